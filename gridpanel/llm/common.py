"""Helpers that the text operators share: tables, stored steps, words and hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from gridpanel.session import shared_dir

WORD = re.compile(r"\w+")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that were running,
    never the steps before, and a step used twice is computed once.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def normal_words(text: str) -> list[str]:
    """Words in lower case without punctuation."""
    return WORD.findall(text.lower())


class BoundedCache(dict):
    """Remembers ``make(key)``; starts afresh once it holds ``limit`` keys, so memory stays bounded."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self._make, self._limit = make, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._make(key)
        return value


def word_hash_cache() -> BoundedCache:
    return BoundedCache(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")))


def hash_words(words: list[str], cache: BoundedCache) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = words[:last].copy()
    for k in range(1, width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + last]
    return mix(total)


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[int | None, str | None], Iterator[tuple]]],
              text: str = "text", key: str = "doc_id") -> DataFrame:
    """Run ``make()(doc_id, text)`` on every row and collect the tuples it yields.

    ``make`` is called once in each task.  Texts are taken one at a time from
    the Arrow batch, and output leaves as soon as it reaches 4,096 rows or 16 MB
    of strings and bytes.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    sized = [k for k, field in enumerate(arrow) if pa.types.is_string(field.type) or pa.types.is_binary(field.type)]

    def run(batches):
        work = make()
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                made = list(work(doc_id, value.as_py()))
                rows += made
                size += sum(len(row[k] or "") for k in sized for row in made)
                if len(rows) >= 4096 or size >= 1 << 24:
                    yield to_batch(rows, arrow)
                    rows, size = [], 0
        if rows:
            yield to_batch(rows, arrow)

    return docs.select(key, text).mapInArrow(run, schema)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of row tuples."""
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
