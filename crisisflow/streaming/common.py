"""Shared pieces of the streaming jobs: file sources, idempotent batch sinks
and the expiring memory of statuses already seen."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crisisflow.session import path_exists

# How long after its last arrival a redelivered status is still recognised.
DEFAULT_LOOKBACK = timedelta(days=1)
# Statuses are remembered in so many groups.  Each costs a Python call per batch, and holds its share of a batch in memory.
STATE_GROUPS = 1 << 12


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a file or a folder of files) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A stream source watches a folder; a single file is read through
        # its folder with a name filter, and spread over the cluster because
        # one file would otherwise be one task per batch.
        folder, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).isFile(hpath)


def run_to_end(writer, trigger: str = "availableNow", timeout_s: float | None = None) -> StreamingQuery:
    """Start a stream writer and wait until it has processed all input.

    ``availableNow`` processes what exists and stops (for scheduled runs and
    tests); ``processingTime=<interval>`` keeps running until stopped.
    """
    if trigger == "availableNow":
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination(timeout_s)
    else:
        q = writer.trigger(processingTime=trigger).start()
    return q


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing that
    folder, so a replayed batch rewrites the same rows instead of adding."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batches written by ``write_batch`` (with their batch_id), or None."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


def first_arrivals(parsed: DataFrame, columns: list[str], lookback: timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The first delivery of each accepted status on a stream of parsed
    payloads, and every reject: (``columns``..., reason, payload).

    A status is remembered for ``lookback`` after it last arrived, on the
    clock of the stream, and then dropped from Spark's state store.  Of
    several deliveries in one batch the lowest event_id counts.  The state
    keeps ids and times of many statuses together, so that Python is called
    once for thousands of rows.  Rows pass the keyed step as JSON.
    """
    fields = ["reason", "payload", *columns]
    row = F.to_json(F.struct(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in parsed.dtypes if c in fields]))
    reject = F.col("reason").isNotNull()
    key = F.when(reject, F.col("event_id")).otherwise(F.col("status_id"))
    keyed = parsed.withColumn("payload", F.when(reject, F.col("payload"))).select(
        F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS)).alias("part"), key.alias("key"), reject.alias("reject"), "event_id", row.alias("row"),
        # The clock of the batch: no row is ever late, and the watermark only ends timeouts.
        F.current_timestamp().alias("arrived")).withWatermark("arrived", "0 seconds")
    milliseconds = max(1, lookback // timedelta(milliseconds=1))

    def first(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        now = state.getCurrentProcessingTimeMs()
        known, until = (np.frombuffer(column, np.int64) for column in (state.get if state.exists else (b"", b"")))
        known, until = known[until > now], until[until > now]
        rows = pd.concat([part[["reject", "key", "event_id", "row"]] for part in parts])
        rows = rows.sort_values(["reject", "key", "event_id"], kind="stable").drop_duplicates(["reject", "key"])
        yield rows.loc[rows["reject"] | ~rows["key"].isin(known), ["row"]]
        arrived = rows.loc[~rows["reject"], "key"].to_numpy(np.int64)
        others = ~np.isin(known, arrived)
        known = np.concatenate([known[others], arrived])
        until = np.concatenate([until[others], np.full(len(arrived), now + milliseconds)])
        if len(known):
            state.update((known.tobytes(), until.tobytes()))
            state.setTimeoutTimestamp(int(until.max()))
        elif state.exists:
            state.remove()

    found = keyed.groupBy("part").applyInPandasWithState(first, "row string", "known binary, until binary", "append", GroupStateTimeout.EventTimeTimeout)
    types = {c: "bigint" if t == "timestamp" else t for c, t in parsed.dtypes}
    values = found.select(F.from_json("row", ", ".join(f"{c} {types[c]}" for c in fields)).alias("v")).select("v.*")
    return values.select(*[F.timestamp_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in parsed.dtypes if c in fields])
