"""Text files whose line order matters, read in splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisisflow.session import fresh_path


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): every line of a text file, numbered from 1.

    A large file is read by several tasks, which don't know how many lines
    come before theirs.  Each line is therefore stored with its split and its
    place in it; the splits' line counts, one row each, then give the numbers.
    The files of a folder are numbered through, by name.
    """
    stored = fresh_path(spark, "numbered_lines")
    (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                  F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(stored))
    lines = spark.read.parquet(stored)
    splits = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(offsets, ["file", "block"]).select((F.col("place") + F.col("offset")).alias("line_no"), "line")
