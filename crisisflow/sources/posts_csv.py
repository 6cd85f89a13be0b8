"""Post files as headed CSV.

Post text holds commas, quotes and line breaks, so files are read with
``multiLine`` and doubled-quote escaping.  A multi-line CSV file cannot be
split, so each file is read by one task; large inputs should come as many
files, which is also how posts are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_SCHEMA = "id BIGINT, keyword STRING, location STRING, text STRING, target INT"
# An unquoted empty field reads as this marker (and then as NULL), so that a
# quoted empty field ("") can stay an empty string.
_NULL_MARKER = "\u0000<null>\u0000"
_CSV_OPTIONS = dict(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                    nullValue=_NULL_MARKER)


def csv_line(posts: DataFrame) -> DataFrame:
    """One CSV line per row: strings quoted with inner quotes doubled,
    numbers bare, NULL as an empty unquoted field."""
    fields = []
    for name, typ in posts.dtypes:
        c = F.col(name)
        if typ == "string":
            v = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        else:
            v = c.cast("string")
        fields.append(F.coalesce(v, F.lit("")))
    return posts.select(F.concat_ws(",", *fields).alias("value"))


def write_posts_csv(posts: DataFrame, path: str) -> None:
    """Write posts as UTF-8 CSV files, one per partition, each with a header.

    ``path`` must not exist yet."""
    header = ",".join(posts.columns)

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], names=["value"])
        # Built anew, as all batches of a task must agree on whether values may be null.
        yield from (pa.RecordBatch.from_arrays(batch.columns, names=["value"]) for batch in batches)

    csv_line(posts).mapInArrow(headed, "value string").write.text(path)


def read_labelled_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read labelled posts with the declared schema; returns (table, rejects).

    A row is rejected when it does not parse, when id or target is missing,
    when target is not 0 or 1, or when text is NULL.  Rejects have the reason,
    every column that could be read, and as ``record`` the raw CSV record if
    it did not parse.
    """
    schema = LABELLED_SCHEMA + ", _corrupt STRING"
    raw = (spark.read.options(**_CSV_OPTIONS, mode="PERMISSIVE",
                              columnNameOfCorruptRecord="_corrupt")
           .schema(schema).csv(path))
    reason = (F.when(F.col("_corrupt").isNotNull(), F.lit("unparsable"))
              .when(F.col("id").isNull(), F.lit("no_id"))
              .when(F.col("target").isNull() | ~F.col("target").isin(0, 1), F.lit("bad_target"))
              .when(F.col("text").isNull(), F.lit("no_text")))
    checked = raw.withColumn("reason", reason)
    columns = ["id", "keyword", "location", "text", "target"]
    table = checked.where(F.col("reason").isNull()).select(*columns)
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "reason", *columns, F.col("_corrupt").alias("record"))
    return table, rejects


def read_unlabelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read unlabelled posts inferring column types; empty fields are NULL."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path)
