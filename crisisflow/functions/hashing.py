"""Deterministic hash buckets built from MD5, equal in Spark and SQL engines.

A bucket depends only on the key and a seed, never on partitioning or row
order, which makes splits and stand-in scores reproducible anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_uint(key: Column) -> Column:
    """First 8 hex digits of the MD5 of ``key`` read as an unsigned integer."""
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")


def seeded_bucket(seed: int | str, key: Column, modulus: int) -> Column:
    """MD5 bucket of the string seed + ':' + key, modulo ``modulus``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return (md5_prefix_uint(text) % F.lit(modulus)).cast("int")
