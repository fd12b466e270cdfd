"""Tables that are written between two steps."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from staylens.llm.batches import map_texts, saved


def test_a_saved_table_leaves_no_shuffled_data_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := f.rsplit("/", 1)[-1]).startswith("shuffle_")}
    before = shuffled()
    rows = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).agg(F.sum("id").alias("sum"))
    found = saved(rows, "shuffled")
    for _ in range(50):  # they are deleted in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert {r["key"]: r["sum"] for r in found.collect()} == {k: sum(range(k, 1000, 10)) for k in range(10)}


def test_a_text_that_is_kept_is_sent_once(documents):
    docs = documents(["two words", None, ""])
    start = lambda: lambda texts: [[len(t or "") for t in texts]]
    found = map_texts(docs, ["doc_id", "text"], [StructField("size", LongType())], start)
    assert sorted(tuple(r) for r in found.collect()) == [(0, "two words", 9), (1, None, 0), (2, "", 0)]
    assert "_text" not in found._jdf.queryExecution().analyzed().toString()
