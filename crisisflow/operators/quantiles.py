"""Exact quantiles that scale: no group's values are gathered into one task.

Values are first counted per (group, value), which collapses ties (word counts
have few distinct values).  A distributed prefix sum over (group, value) then
gives every distinct value its rank interval, and each requested rank is
looked up by interval, so the work is a couple of shuffles of the distinct
values whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisisflow.operators.ranking import prefix_sum


def _ranked_values(df: DataFrame, value_col: str, group_cols: list[str], count_col: str | None) -> DataFrame:
    count = F.sum(count_col) if count_col else F.count(F.lit(1))
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(count.alias("_cnt")))
    ranked = prefix_sum(counts, [*group_cols, value_col], "_cnt", "_before")
    stats = ranked.groupBy(*group_cols).agg(F.min("_before").alias("_start"),
                                            F.sum("_cnt").alias("_n"))
    ranked = ranked.join(stats, group_cols)
    return ranked.withColumn("_lo_rank", F.col("_before") - F.col("_start"))


def quantiles(df: DataFrame, value_col: str, probs: list[float],
              group_cols: list[str] | None = None, method: str = "linear",
              count_col: str | None = None) -> DataFrame:
    """(group..., q, value, n) per group and probability.

    ``count_col`` tells how many times a row counts (by default once).

    ``linear``: interpolate at 0-based position q(n-1) between neighbours.
    ``nearest``: the value at 1-based rank ceil(q n) (at least 1), an actual
    value of the data.
    """
    group_cols = list(group_cols or [])
    if not group_cols:
        out = quantiles(df.withColumn("_g", F.lit(0)), value_col, probs, ["_g"], method, count_col)
        return out.drop("_g")
    ranked = _ranked_values(df, value_col, group_cols, count_col)
    n = F.col("_n").cast("double")
    wanted = []
    for q in probs:
        if method == "linear":
            pos = F.lit(q) * (n - 1)
            lo, hi = F.floor(pos), F.ceil(pos)
        else:
            r = F.greatest(F.ceil(F.lit(q) * n) - 1, F.lit(0))
            lo, hi = r, r
        wanted.append(F.struct(F.lit(q).alias("q"), lo.cast("long").alias("lo"),
                               hi.cast("long").alias("hi"), pos.alias("pos") if method == "linear"
                               else lo.cast("double").alias("pos")))
    start, end = F.col("_lo_rank"), F.col("_lo_rank") + F.col("_cnt")
    hits = ranked.select(
        *group_cols, value_col, "_n",
        F.explode(F.filter(F.array(*wanted), lambda w: ((w["lo"] >= start) & (w["lo"] < end))
                           | ((w["hi"] >= start) & (w["hi"] < end)))).alias("_w"))
    v = F.col(value_col).cast("double")
    agg = hits.groupBy(*group_cols, F.col("_w.q").alias("q")).agg(
        F.first("_n").alias("n"),
        F.first("_w.pos").alias("_pos"),
        F.first("_w.lo").alias("_lo"),
        F.min(v).alias("_vmin"), F.max(v).alias("_vmax"))
    # A row covering both lo and hi contributes to both; with lo == hi or one
    # covering row, min == max.  Otherwise the lo value is the smaller one.
    frac = F.col("_pos") - F.col("_lo")
    value = F.col("_vmin") + (F.col("_vmax") - F.col("_vmin")) * frac
    return agg.select(*group_cols, "q", value.alias("value"), F.col("n").cast("long").alias("n"))
