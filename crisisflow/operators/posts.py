"""Operators over post tables (id, keyword, location, text[, target])."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.functions.hashing import seeded_bucket

POST_COLUMNS = ["id", "keyword", "location", "text", "target"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per id.  Post files promise that rows sharing an id are exact
    copies, so whole-row DISTINCT gives one row per id; it runs as a hash
    aggregation with map-side partial deduplication."""
    return posts.distinct()


def with_word_count(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words: pieces between single spaces, empty pieces included."""
    return posts.withColumn("n_words", T.word_count(text_col).cast("int"))


def min_words_filter(posts: DataFrame, min_words: int = 3) -> DataFrame:
    """Keep posts with at least ``min_words`` words (by ``word_count``)."""
    counted = posts if "n_words" in posts.columns else with_word_count(posts)
    return counted.where(F.col("n_words") >= min_words)


def holdout_split(posts: DataFrame, seed: int = 0, test_percent: int = 30,
                  id_col: str = "id") -> DataFrame:
    """Add bucket (MD5 of seed:id, mod 100) and split ('test' below
    ``test_percent``, else 'train').  Independent of partitioning and order."""
    bucket = seeded_bucket(seed, F.col(id_col), 100)
    return (posts.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < test_percent, "test").otherwise("train")))


def normalize_missing(posts: DataFrame) -> DataFrame:
    """Empty location becomes NULL; NULL or empty keyword becomes 'none'."""
    return (posts.withColumn("location", T.empty_to_null("location"))
            .withColumn("keyword", F.coalesce(T.empty_to_null("keyword"), F.lit("none"))))


def union_corpora(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Stack two post files by column name; the absent target is NULL."""
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def first_rows(posts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids, ordered by id (a top-k report)."""
    return posts.orderBy("id").limit(n)


def decoded_keyword(col: str = "keyword"):
    """Percent-decoded keyword, 'none' when NULL or empty."""
    return F.coalesce(T.percent_decode(T.empty_to_null(col)), F.lit("none"))
