"""Global orders without a single-partition window.

A ``row_number()`` or running sum over a whole table with no PARTITION BY
runs in one task.  These helpers range-partition the rows on the order
instead, compute the running value inside each range, and add each range's
offset, taken from a table with one row per range (small by construction, so
it is broadcast).  The order must be total (add a unique tiebreak column) for
the result not to depend on partitioning.  The range-partitioned rows are
checkpointed to the shared folder, which also cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisisflow.session import checkpoint_root


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sum(df: DataFrame, order: list[Column | str], value_col: str, out_col: str,
               buckets: int | None = None, inclusive: bool = False) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows before this one
    in ``order`` (exclusive by default; ``inclusive`` adds the row itself)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _buckets(df, buckets)
    # The range assignment is checkpointed so that the per-range running sums
    # and the per-range totals read the very same assignment: two separate
    # range exchanges would each sample their own boundaries.
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_rng", F.spark_partition_id())
              .checkpoint(eager=True))
    frame = (Window.partitionBy("_rng").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum(value_col).over(frame), F.lit(0)).cast("long"))
    totals = ranged.groupBy("_rng").agg(F.sum(value_col).cast("long").alias("_tot"))
    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rng", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_rng")
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long")).drop(
        "_rng", "_local", "_off")


def global_row_number(df: DataFrame, order: list[Column | str], out_col: str = "rn",
                      buckets: int | None = None) -> DataFrame:
    """Add a 1-based row number over the whole table in ``order``."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    out = prefix_sum(ones, order, "_one", out_col, buckets=buckets, inclusive=True)
    return out.drop("_one")
