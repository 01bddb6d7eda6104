"""Words, word hashes and row-wise Arrow mapping shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.config import work_root

# Entries a worker keeps in a word cache before it starts afresh.
CACHE_WORDS = 500_000

# Bytes of text that a worker turns into words at a time.
SLICE_BYTES = 4_000_000


class WordHashes(dict):
    """64-bit hash of a word (bytes), computed once while the word stays cached."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (wraps modulo 2**64)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``id``, ``text`` and ``digest`` of each row of ``docs``.

    ``row`` packs every column but the text, so none of their names can clash.
    ``id`` orders the documents: a null id comes after every other.  ``id`` and
    ``digest`` together name a row's text, also where ids repeat.
    """
    key = F.col(id_col).cast("long")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.coalesce(key, F.lit(2**63 - 1)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of ``name type`` pairs with the types these operators return."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
             "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def map_rows(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], ddl: str,
             batch_rows: int = 2000) -> DataFrame:
    """Run a generator of result tuples over each partition, batch by batch.

    ``rows`` gets the partition's record batches and yields tuples in the order
    of ``ddl``; they leave in batches, so no more than one batch is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(ddl)
        held: list[tuple] = []
        for row in rows(batches):
            held.append(row)
            if len(held) >= batch_rows:
                yield _batch(held, schema)
                held = []
        if held:
            yield _batch(held, schema)

    return df.mapInArrow(run, ddl)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
