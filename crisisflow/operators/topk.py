"""Top-k per group without sorting a whole group in one task.

A window partitioned only by the group puts every row of a hot group (say,
all distinct tokens of one class) into one task.  Here rows are first cut
into ``salt`` hash buckets per group and the top k of each bucket is kept;
the global top k of a group is among those, so the second window only sees
at most k x salt rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_col: str, salt: int = 64, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (which must be a
    total order), numbered 1..k in ``rank_col``."""
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt))
    stage1 = df.withColumn("_b", bucket)
    w1 = Window.partitionBy(*group_cols, "_b").orderBy(*order)
    pre = stage1.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_b")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
