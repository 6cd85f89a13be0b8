"""Shared-folder helpers."""

import os

from crisisflow.session import bounded_broadcast, publish


def test_publish_keeps_the_first_copy(spark, scratch):
    target = os.path.join(scratch, "artifact")
    publish(spark, lambda folder: spark.range(3).write.parquet(folder), target)
    publish(spark, lambda folder: spark.range(5).write.parquet(folder), target)
    assert spark.read.parquet(target).count() == 3
    assert [p for p in os.listdir(scratch) if ".part-" in p] == []


def test_bounded_broadcast_respects_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in bounded_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in bounded_broadcast(big, 100)._jdf.queryExecution().logical().toString().lower()
