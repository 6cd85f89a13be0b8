"""Named Parquet tables in a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LABELLED_POSTS = "labelled_posts"
UNLABELLED_POSTS = "unlabelled_posts"
STATUS_RAW = "status_raw"
WIRE_CHUNKS = "wire_chunks"
TRACKED_KEYWORDS = "tracked_keywords"
WORD_VECTOR_LINES = "word_vector_lines"
STATUS_LABELS = "status_labels"
ALERT_LOG = "alert_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    A small table stored as one Parquet row group scans as a single
    partition, which would run all the per-row text and JSON work in one
    task.  With ``spread``, a scan with fewer partitions than the cluster's
    default parallelism is round-robin repartitioned to it; a large table
    already scans in many partitions and is left as it is (no shuffle).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df
