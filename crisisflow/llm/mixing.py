"""Mixing the documents of several sources to target weights.

Each source gets a target number of words. A source takes part in complete
epochs first; what then remains of its target is filled by Efraimidis-Spirakis
sampling: a document's key is an exponential variable divided by its quality
weight, and the source's documents are taken in the order of their keys until
their sizes, summed along that order, reach the remaining budget. The document
at the boundary counts with the words that still fit, so targets are met to
the word.

A source may hold most of the corpus, so its documents are never sorted in one
task: keys fall into fixed ranges, whose summed sizes tell in which range the
budget ends, and only the documents of that range are sorted.

Texts are measured where they are read; only ids and numbers are joined and
shuffled. Keys come from a hash of the seed, the id and the text, so reruns agree. A
null text has no words; null is a source of its own, after all others; ties
and repeated rows are taken one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisisflow.llm.tables import read_corpus
from crisisflow.session import fresh_path

MOST_EPOCHS = 3
KEY_RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: Quality weight of documents labelled good, labelled poor, and not labelled.
GOOD, POOR, UNLABELLED = 2.0, 0.5, 1.0


def source_targets(sizes: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Target words of each source, from (source, source_size), one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the size of the whole corpus. No target exceeds `most_epochs` times the
    source's size; what a source cannot take goes to the others by weight.
    """
    # The table has a row per source; these windows never see documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rising = Window.orderBy("fill_level", "weight", F.col("source").asc_nulls_last())
    everything = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sources fill up in the order of size over weight. Were all before a source
    # full, `level` words per unit of weight would be left for it and the rest;
    # the highest such level is the one at which the shares add up.
    return (sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
            .withColumn("fill_level", most_epochs * F.col("source_size") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - most_epochs * (F.sum("source_size").over(upto) - F.col("source_size")))
                        / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")))
            .withColumn("target", F.least((most_epochs * F.col("source_size")).cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, luck) of `docs` (doc_id, source, text): words, and a number between 0 and 1 drawn by hash."""
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), luck.alias("luck"))


def mix_sources(measured: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How many words the mix takes of each document (repeats counted).

    `measured` comes from `measure`, with quality_weight added (above 0; null
    counts as 1). Returns doc_id, size, source_size, target, taken; one row per
    row of `measured`.
    """
    spark = measured.sparkSession
    weight = F.coalesce(F.when(F.col("quality_weight") > 0, F.col("quality_weight")), F.lit(UNLABELLED))
    measured = (measured.withColumn("key", -F.log("luck") / weight)
                .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES).cast("int"))
                .select("doc_id", "source", "size", "key", "key_range"))
    path = fresh_path(spark, "mix")
    measured.write.parquet(path)
    measured = spark.read.parquet(path)

    ranges = measured.groupBy("source", "key_range").agg(F.sum("size").alias("held"))
    along = Window.partitionBy("source").orderBy("key_range")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")), most_epochs)
    targets = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))
    ends = (ranges.withColumn("upto", F.sum("held").over(along)).withColumnRenamed("source", "ranged")
            .join(targets, F.col("ranged").eqNullSafe(F.col("source")))
            .groupBy("source", "source_size", "target", "epochs", "budget")
            .agg(F.min(F.when(F.col("upto") > F.col("budget"), F.struct("key_range", (F.col("upto") - F.col("held")).alias("before")))).alias("end"))
            .withColumnRenamed("source", "of"))
    # Documents meet their source's budget by range, so a large source is no single join key.
    by_range = (ranges.select(F.col("source").alias("from"), F.col("key_range").alias("range"))
                .join(ends, F.col("from").eqNullSafe(F.col("of"))))
    dealt = measured.join(by_range, F.col("source").eqNullSafe(F.col("from")) & (F.col("key_range") == F.col("range")))
    at_end = F.coalesce(F.col("key_range") == F.col("end.key_range"), F.lit(False))
    inner = F.when(F.col("end").isNull() | (F.col("key_range") < F.col("end.key_range")), F.col("size")).otherwise(0)
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("budget") - F.col("end.before") - (F.sum("size").over(order) - F.col("size"))
    parts = dealt.where(~at_end).withColumn("part", inner).unionByName(
        dealt.where(at_end).withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left))))
    return parts.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def with_quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality_weight to documents from a table of labels (doc_id, quality)."""
    weights = (labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
               .agg(F.max(F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR)).alias("quality_weight")))
    return docs.join(weights, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source; labelled quality decides which are taken more often."""
    read = lambda name: read_corpus(spark, data_dir, name)
    return mix_sources(with_quality_weights(measure(read("documents")), read("labels")))
