"""Column expressions that turn raw report lines into typed JSON records.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors and never goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.schemas import CORRUPT

# from_json options: keep bad records visible in the corrupt column.  Passing
# any option also stops the optimizer from pruning unused fields out of the
# parse, which would let badly typed, unused fields slip through.
PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# The forms in which records state times and dates.
TIME_FORM = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


def decoded_text(line: Column, encoding: str) -> Column:
    """Line bytes decoded with ``encoding``, trailing white space removed."""
    return F.regexp_replace(F.decode(line, encoding), r"\s+$", "")


def starts_array(text: Column) -> Column:
    return text.rlike(r"^\s*\[")


def starts_object(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def array_elements(text: Column) -> Column:
    """JSON text of each element of a top-level array; NULL if not an array.

    An element that is not an object becomes NULL, so that a string that holds
    JSON text does not pass for the record it spells.
    """
    raw = F.from_json(text, T.ArrayType(T.StringType()), {"allowSingleQuotes": "false"})
    kinds = F.try_parse_json(text).try_cast("array<variant>")
    return F.zip_with(raw, kinds, lambda x, kind: F.when(F.schema_of_variant(kind).startswith("OBJECT"), x))


def is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value of ``text``."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def spelled_out(text: Column, field: str) -> Column:
    """True when ``field`` of the JSON object ``text`` is a string, whatever it holds.

    The exact test parses the object again; a pattern leaves it to the rare lines
    that may need it.
    """
    as_map = F.from_json(text, T.StructType([T.StructField(field, T.MapType(T.StringType(), T.StringType()))]))
    return text.rlike(rf'"{field}"\s*:\s*"') & as_map[field].isNull()


def stated(text: Column, kind: T.DataType) -> Column:
    """A time or date from its text; NULL unless it has one of the forms above."""
    form = DATE_FORM if isinstance(kind, T.DateType) else TIME_FORM
    return F.when(text.rlike(form), text.try_cast(kind))


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is one well-formed JSON value."""
    return F.try_parse_json(text).isNotNull()


def parse_struct(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` with ``schema``; bad records fill the corrupt column."""
    return F.from_json(text, schema, PERMISSIVE)


def non_finite(value: Column) -> Column:
    """True for NaN and infinities, which the parser accepts from strings."""
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def string_shadow(schema: T.StructType) -> T.StructType:
    """The same field names with every type replaced by string.

    Parsing with this schema never fails, so a field that is NULL in the
    typed parse but set here held a value of the wrong type.
    """
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
