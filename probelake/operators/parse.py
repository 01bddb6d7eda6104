"""Parse raw report lines into typed measurement records.

Rules, applied to each line of a selected file:

- bytes are decoded (ISO-8859-1 by default) and trailing white space dropped;
  a blank line gives nothing;
- a top-level JSON array gives one element per entry, any other line one;
- an element is a valid record when it is a JSON object whose schema fields
  are absent, null, or of the declared type.  String fields take any JSON
  value (non-strings as their JSON text); numbers and booleans need JSON
  numbers and booleans; times take ``YYYY-MM-DD HH:MM:SS`` or ISO 8601 (UTC);
- a record belongs to test ``t`` when its ``test_name`` is ``t`` and the key
  of its file contains ``-t-``.

Parsing is two ``from_json`` passes, both JVM-side: the first types the base
fields and keeps ``test_keys`` as JSON text; the second types ``test_keys``
with the union of all test schemas and, in parallel, as plain strings.  A
field that is NULL when typed but set as a string held a wrong type, which
lets one pass validate every test's fields exactly, whatever the record's
test is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.config import DEFAULT_ENCODING, TESTS
from probelake.functions import json as J
from probelake.schemas import BASE_FIELDS, BASE_NAMES, BASE_WITH_RAW_KEYS, CORRUPT, STATED, TEST_KEYS

# Reasons a record is rejected, in the order a line reports them.
REASONS = ("not_json", "not_object", "bad_type", "other_test")


def union_test_keys() -> T.StructType:
    """All test_keys fields of the registered tests in one struct."""
    seen: dict[str, T.DataType] = {}
    for schema in TEST_KEYS.values():
        for field in schema.fields:
            if field.name in seen and seen[field.name] != field.dataType:
                raise ValueError(f"test_keys field {field.name} has two types")
            seen[field.name] = field.dataType
    return T.StructType([T.StructField(n, t) for n, t in seen.items()])


def test_token(test_name: Column | str) -> Column:
    """The substring ``-{test}-`` that marks a key as holding that test."""
    name = F.lit(test_name) if isinstance(test_name, str) else test_name
    return F.concat(F.lit("-"), name, F.lit("-"))


def elements(lines: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """One row per JSON element of each non-blank line.

    Keeps every input column and adds ``element`` (JSON text) and ``origin``:
    ``line`` for a whole line, ``array`` for an entry of a top-level array,
    ``bad_array`` for a line that opens an array but is not valid JSON.
    """
    keep = [c for c in lines.columns]
    text = lines.select(*keep, J.decoded_text(F.col("line"), encoding).alias("_text"))
    is_array = J.starts_array(F.col("_text"))
    split = text.select(
        *keep,
        "_text",
        F.when(is_array, J.array_elements(F.col("_text"))).alias("_entries"),
        F.when(~is_array, F.lit("line"))
        .when(J.array_elements(F.col("_text")).isNotNull() & J.is_one_value(F.col("_text")), F.lit("array"))
        .otherwise(F.lit("bad_array"))
        .alias("origin"),
    )
    entries = (
        F.when(F.length("_text") == 0, F.array().cast("array<string>"))
        .when(F.col("origin") == "line", F.array(F.col("_text")))
        .when(F.col("origin") == "array", F.col("_entries"))
        .otherwise(F.array(F.lit(None).cast("string")))
    )
    return split.select(*keep, "origin", F.explode(entries).alias("element"))


def parse_elements(elems: DataFrame) -> DataFrame:
    """Type each element; adds the base fields, ``_tk``/``_tks`` and ``base_reason``.

    ``base_reason`` is NULL for an object whose base fields are well typed and
    whose ``test_keys`` is absent, null or an object; otherwise the first
    applicable reason among ``not_json``, ``not_object`` and ``bad_type``.
    """
    carry = [c for c in elems.columns]
    # Each from_json sits in a generator over a one-element array: the
    # optimizer cannot push filters through it, so each parse runs once per
    # element instead of once per reference.
    first = elems.select(*carry, F.explode(F.array(J.parse_struct(F.col("element"), BASE_WITH_RAW_KEYS))).alias("_r"))
    r = F.col("_r")
    raw_keys = r["test_keys"]
    union = union_test_keys()
    reason = (
        F.when(F.col("origin") == "bad_array", F.lit("not_json"))
        .when(F.col("element").isNull(), F.lit("not_object"))
        .when(
            ~J.starts_object(F.col("element")),
            F.when((F.col("origin") == "array") | J.is_valid_json(F.col("element")), F.lit("not_object")).otherwise(
                F.lit("not_json")
            ),
        )
        .when(
            r[CORRUPT].isNotNull(),
            F.when(J.is_valid_json(F.col("element")), F.lit("bad_type")).otherwise(F.lit("not_json")),
        )
        .when((F.col("origin") == "line") & ~J.is_one_value(F.col("element")), F.lit("not_json"))
        .when(F.coalesce(J.non_finite(r["test_runtime"]), F.lit(False)), F.lit("bad_type"))
        .when(raw_keys.isNotNull() & (~J.starts_object(raw_keys) | J.spelled_out(F.col("element"), "test_keys")), F.lit("bad_type"))
    )
    stated = {f.name: J.stated(r[f.name], f.dataType) for f in BASE_FIELDS.fields if f.name in STATED}
    for name, value in stated.items():
        reason = reason.when(r[name].isNotNull() & value.isNull(), F.lit("bad_type"))
    keys = F.struct(
        J.parse_struct(raw_keys, T.StructType(union.fields)).alias("_tk"),
        F.from_json(raw_keys, J.string_shadow(union)).alias("_tks"),
    )
    second = first.select(
        *carry,
        *[stated.get(name, r[name]).alias(name) for name in BASE_NAMES],
        reason.alias("base_reason"),
        F.explode(F.array(keys)).alias("_k"),
    )
    return second.select(*carry, *BASE_NAMES, "base_reason", F.col("_k._tk").alias("_tk"), F.col("_k._tks").alias("_tks"))


def keys_valid(test_name: str) -> Column:
    """True when the test_keys fields of ``test_name`` are all well typed."""
    cond = F.lit(True)
    for field in TEST_KEYS[test_name].fields:
        typed, raw = F.col("_tk")[field.name], F.col("_tks")[field.name]
        cond = cond & ~(typed.isNull() & raw.isNotNull())
        if isinstance(field.dataType, T.DoubleType):
            cond = cond & ~F.coalesce(J.non_finite(typed), F.lit(False))
    return cond


def keys_struct(test_name: str) -> Column:
    """The typed test_keys struct of ``test_name`` (never NULL itself)."""
    return F.struct(*[F.col("_tk")[f.name].alias(f.name) for f in TEST_KEYS[test_name].fields])


def record_test(tests: Iterable[str] = TESTS) -> Column:
    """Test a valid element belongs to, or NULL when it belongs to none."""
    expr = None
    for t in tests:
        ok = (F.col("test_name") == t) & F.col("key").contains(f"-{t}-") & keys_valid(t)
        expr = F.when(ok, F.lit(t)) if expr is None else expr.when(ok, F.lit(t))
    return F.when(F.col("base_reason").isNull(), expr)


def keys_json(tests: Iterable[str] = TESTS) -> Column:
    """Canonical JSON text of the record's own test_keys fields.

    Absent fields and nulls give the same text, so comparing this column
    compares every test_keys field with nulls equal.
    """
    expr = None
    for t in tests:
        branch = F.to_json(keys_struct(t))
        cond = F.col("test") == t
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def records(
    lines: DataFrame,
    tests: Iterable[str] = TESTS,
    encoding: str = DEFAULT_ENCODING,
    more: Iterable[Column] = (),
) -> DataFrame:
    """Valid records of the given tests from ``lines`` (columns ``key``, ``line``, ...).

    Returns the input columns except ``line``, plus ``test`` (the test the
    record belongs to), the eleven base fields and ``test_keys_json``.  ``more``
    are further columns, computed from ``element``, the record's JSON text.
    """
    tests = tuple(tests)
    parsed = parse_elements(elements(lines, encoding))
    carry = [c for c in lines.columns if c != "line"]
    kept = parsed.withColumn("test", record_test(tests)).where(F.col("test").isNotNull())
    return kept.select(*carry, "test", *BASE_NAMES, keys_json(tests).alias("test_keys_json"), *more)


def typed_test_keys(test_name: str, column: str = "test_keys_json") -> Column:
    """The typed test_keys struct of one test from its canonical JSON text."""
    return F.from_json(F.col(column), TEST_KEYS[test_name])


def rejected(lines: DataFrame, test_name: str, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Rejected elements of lines read for ``test_name`` with their reason."""
    parsed = parse_elements(elements(lines, encoding))
    reason = F.coalesce(
        F.col("base_reason"),
        F.when(~keys_valid(test_name), F.lit("bad_type")),
        F.when(F.col("test_name").isNull() | (F.col("test_name") != test_name), F.lit("other_test")),
    )
    carry = [c for c in lines.columns]
    return parsed.select(*carry, reason.alias("reason")).where(F.col("reason").isNotNull())
