"""Keyword matching: a post matches a keyword when every term of the keyword
occurs among the post's tokens, in any order and position.

``match_keywords`` is the batch form: distinct tokens are exploded and joined
to the (term -> keyword) table, which is broadcast after a size check, and
only matching (post, keyword, term) rows are shuffled to count terms.
``matched_keywords`` is the stateless form, which also works on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.session import bounded_broadcast


def keyword_terms(keywords: DataFrame) -> DataFrame:
    """(keyword, term, n_terms) for every distinct term of every keyword."""
    kw = keywords.select("keyword", F.array_distinct("terms").alias("terms")).where(
        F.size("terms") > 0).distinct()
    return kw.select("keyword", F.explode("terms").alias("term"),
                     F.size("terms").alias("n_terms"))


def match_keywords(posts: DataFrame, id_cols: list[str], tokens_col: str,
                   keywords: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per (post, keyword) match, keyed by ``id_cols``.

    ``carry`` columns (constant per post) ride along, so callers need no join
    back to the posts.
    """
    carry = list(carry or [])
    tok = posts.select(*id_cols, *carry, F.explode(F.array_distinct(tokens_col)).alias("term"))
    terms = bounded_broadcast(keyword_terms(keywords))
    # Carried columns are constant per post, so grouping by them changes
    # nothing and keeps the aggregation hash-based.
    hits = (tok.join(terms, "term")
            .groupBy(*id_cols, *carry, "keyword", "n_terms")
            .agg(F.count(F.lit(1)).alias("_hits")))
    return hits.where(F.col("_hits") == F.col("n_terms")).select(*id_cols, "keyword", *carry)


def first_keyword(posts: DataFrame, id_cols: list[str], tokens_col: str,
                  keywords: DataFrame) -> DataFrame:
    """(ids..., keyword): the first matching keyword in code-point order."""
    m = match_keywords(posts, id_cols, tokens_col, keywords)
    return m.groupBy(*id_cols).agg(F.min("keyword").alias("keyword"))


def matched_keywords(posts: DataFrame, tokens_col: str, keywords: DataFrame) -> DataFrame:
    """``posts`` with a row for each keyword that its tokens match, in column
    ``keyword``; other posts are left out.

    Every keyword is looked up by its longest term alone, so a match is found
    in one join, without counting.  That needs no state and works on streams.
    """
    looked_up = keywords.select("keyword", F.array_distinct("terms").alias("_terms")).where(F.size("_terms") > 0).distinct().select(
        "keyword", "_terms", F.array_max(F.transform("_terms", lambda t: F.struct(F.length(t).alias("n"), t.alias("term"))))["term"].alias("_term"))
    tokens = posts.withColumn("_term", F.explode(F.array_distinct(tokens_col)))
    return (tokens.join(bounded_broadcast(looked_up), "_term")
            .where(F.size(F.array_except("_terms", tokens_col)) == 0).drop("_term", "_terms"))


def with_first_keyword(posts: DataFrame, text_col: str, keywords: DataFrame, out_col: str = "keyword") -> DataFrame:
    """Add the first keyword, in code-point order, that each text matches, or NULL."""
    texts = posts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    first = (matched_keywords(texts.withColumn("_tokens", T.regex_tokens("_text")), "_tokens", keywords)
             .groupBy("_text").agg(F.min("keyword").alias(out_col)))
    return posts.join(first, F.col(text_col) == F.col("_text"), "left").drop("_text")
