"""Running Python over the rows of a DataFrame in pieces of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from staylens.sources.store import work_folder

#: Bytes of text one call handles at once; a single longer text is handled alone.
PIECE_BYTES = 4 << 20


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile frees its shuffled data as soon as it is complete.

    Otherwise that data stays on the executors' disks until Spark's driver happens to collect its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """df written as a Parquet table on the shared storage and read again.

    Cuts the lineage: later steps survive lost executors and compute nothing twice.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def saved_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like saved(), in buckets by a hash of the key: what groups or joins the rows by it later needs no shuffle.

    Each task writes its own rows to files of their buckets, so writing needs none either.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_freed(spark):
        df.write.format("parquet").option("compression", "zstd").bucketBy(buckets, key).option("path", work_folder(spark, name)).saveAsTable(table)
    return spark.table(table)


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `most` bytes of text each (or a single row)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, keep: list[str], added: list[StructField], start: Callable) -> DataFrame:
    """The `keep` columns of every row, and the `added` columns computed from its text.

    start() is called once in each task and returns a function from a list of
    texts (None where null) to one array of values for each added column. A text that
    is kept is sent to Python once, not twice.
    """
    schema = StructType([docs.schema[c] for c in keep] + added)
    n = len(keep)
    name, sent = ("text", []) if "text" in keep else ("_text", [docs["text"].alias("_text")])

    def run(batches):
        work = start()
        for batch in batches:
            for piece in pieces(batch, name):
                values = work(piece.column(name).to_pylist())
                columns = [pa.array(v, from_pandas=True) for v in values]
                yield pa.RecordBatch.from_arrays(piece.columns[:n] + columns, names=schema.names)

    return docs.select(*keep, *sent).mapInArrow(run, schema)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)
