"""The tracked keyword list, as a table or as the feed's JSON file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions import text as T


def load_keyword_list(raw: DataFrame, col: str = "keyword") -> DataFrame:
    """(keyword, raw, terms): percent-decoded, lower-cased keyword, the stored
    value, and the keyword split on single spaces with empty pieces dropped.

    One row per distinct stored value.
    """
    stored = raw.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    keyword = F.lower(T.percent_decode(F.col("raw")))
    return stored.select(
        keyword.alias("keyword"), "raw",
        F.filter(F.split(keyword, " ", -1), lambda t: t != "").alias("terms"))


def read_keyword_file(spark: SparkSession, path: str) -> DataFrame:
    """(raw): the distinct stored values of a keyword file, a JSON object
    whose member ``keywords`` is an array of strings."""
    lists = spark.read.schema("keywords ARRAY<STRING>").json(path, multiLine=True, mode="FAILFAST")
    return lists.select(F.explode("keywords").alias("raw")).where(F.col("raw").isNotNull()).distinct()


def write_keyword_file(raw: DataFrame, path: str) -> None:
    """Write the values of column ``raw`` as a keyword file, sorted by code point.

    The file appears at ``path`` in one step, so a feed never reads half a
    list.  ``path`` must not exist yet: the list in use stays until its owner
    switches to the new file.
    """
    spark = raw.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        raise FileExistsError(path)
    folder = f"{path}.part-{uuid.uuid4().hex}"
    # The format is a single object, so the list has to be a single row.
    keywords = F.array_sort(F.collect_set("raw"))
    raw.agg(F.to_json(F.struct(keywords.alias("keywords")))).coalesce(1).write.text(folder)
    part = next(f.getPath() for f in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if f.getPath().getName().startswith("part-"))
    renamed = fs.rename(part, target)
    fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
    if not renamed:
        raise FileExistsError(path)
