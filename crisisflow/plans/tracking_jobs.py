"""Which tracked keywords earn their place on the feed's list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators.matching import match_keywords
from crisisflow.operators.ranking import global_row_number, prefix_sum
from crisisflow.plans.post_reports import labelled
from crisisflow.plans.status_reports import feed_keywords
from crisisflow.session import written


def best_cover(sets: DataFrame) -> list[str]:
    """Members of ``sets`` (members, n), each the one in most rows that no
    earlier one is in, until every row is covered; ties in code-point order.

    A step depends on all before it, so each is one small aggregation; only
    the chosen member reaches the driver.
    """
    chosen: list[str] = []
    while True:
        left = sets.where(~F.arrays_overlap("members", F.array(*map(F.lit, chosen)).cast("array<string>")))
        best = (left.select(F.explode("members").alias("member"), "n").groupBy("member").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "member").first())
        if best is None:
            return chosen
        chosen.append(best.member)


def tracking_list_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tracked keywords by the real incidents that each adds to those
    before it, with the false alarms it brings and the incidents still missed."""
    keywords = feed_keywords(spark, data_dir)
    posts = written(labelled(spark, data_dir).select("id", "target", "text").distinct()
                    .select("id", "target", T.regex_tokens("text").alias("tokens")), "ranking_posts")
    hits = match_keywords(posts, ["id"], "tokens", keywords, carry=["target"])
    # Posts that match the same keywords count as one row from here on.
    sets = written(hits.groupBy("id", "target").agg(F.array_sort(F.collect_set("keyword")).alias("members"))
                   .groupBy("members", "target").agg(F.count(F.lit(1)).alias("n")), "keyword_sets")
    chosen = best_cover(sets.where("target = 1"))
    useful = spark.createDataFrame([(k, keyword) for k, keyword in enumerate(chosen, 1)], "rank INT, keyword STRING")
    rest = global_row_number(keywords.select("keyword").distinct().join(useful, "keyword", "left_anti"), ["keyword"], "place")
    ranks = written(useful.unionByName(rest.select((F.col("place") + len(chosen)).cast("int").alias("rank"), "keyword")), "keyword_ranks")
    first = (sets.select("members", "target", "n", F.explode("members").alias("keyword")).join(ranks, "keyword")
             .groupBy("members", "target", "n").agg(F.min("rank").alias("rank")))
    counted = first.groupBy("rank").agg(*(F.sum(F.when(F.col("target") == k, F.col("n")).otherwise(0)).alias(name) for name, k in (("added", 1), ("false_alarms", 0))))
    rows = ranks.join(counted, "rank", "left").fillna(0, ["added", "false_alarms"])
    incidents = posts.where("target = 1").count()
    found = prefix_sum(rows, ["rank"], "added", "found", inclusive=True)
    return found.select("rank", "keyword", "added", "false_alarms", (F.lit(incidents) - F.col("found")).cast("long").alias("missed"))
