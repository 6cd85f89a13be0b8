"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int, by: str) -> DataFrame:
    """About `most` rows of each value of `by` at most, chosen by a hash of `key`; all rows where there are fewer.

    Only the row counts per value reach the driver, so `by` must have few values.
    """
    shares = {r[by]: min(1.0, most / r["count"]) for r in rows.groupBy(by).count().collect()}
    chosen = F.lit(False)
    for value, share in sorted(shares.items(), key=str):
        chosen = chosen | (F.col(by).eqNullSafe(F.lit(value)) & (F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_PARTS)) < int(share * _PARTS)))
    return rows.where(chosen)
