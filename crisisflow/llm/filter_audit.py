"""How quality filters interact: what each removes, in every order of applying them.

A document fails a filter or not, whatever the order, so one pass over the
texts gives it a mask of failed filters, and documents with equal masks count
as one cell. A recursive query then builds all orders: each level extends a
prefix of filters by one not yet used, joins the cells of the part, and reads
from the bits applied so far what this step keeps and removes.

Null texts are empty. A document is a copy if a smaller `doc_id` has the same
text; one without a `doc_id` is none. Labels given more than once count as
good or toxic if any of them says so. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.tables import read_corpus
from crisisflow.session import fresh_path

#: One letter per filter; a filter's bit in the mask follows its place here.
FILTERS = "ABCDE"
COPY = "E"
_SPACES = "\t\n\x0b\x0c\r"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone."""
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) for every row of `docs` (doc_id, text, lang).

    Only ids, digests and masks are shuffled. The first document of each text
    is found by digest and joined by id, so a text with many copies is no hot key.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << FILTERS.index(letter)).otherwise(0) for letter, fails in text_failures(text).items()]
    path = fresh_path(spark, "filter_masks")
    docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"),
                F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(path)
    masks = spark.read.parquet(path)
    first = masks.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return (masks.join(first, (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
            .select("doc_id", "part", (F.col("mask") + F.when(copy, 1 << FILTERS.index(COPY)).otherwise(0)).alias("mask")))


def mask_cells(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per part with its cells: how many documents have each mask, and how many of those are good or toxic."""
    marked = (labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    counted = masks.join(marked, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return counted.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def _total(of: str, where: str) -> str:
    return f"aggregate(filter(cells, c -> {where}), 0L, (total, c) -> total + c.{of})"


#: Of the documents that fail the step's filter: those that no earlier filter removed.
_REMOVED = "c.mask & bit != 0 AND c.mask & applied = 0"
_LETTERS = ", ".join(f"struct('{letter}', {1 << k})" for k, letter in enumerate(FILTERS))
ORDERS = f"""
WITH RECURSIVE steps(part, prefix, step, letter, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{cells}}
  UNION ALL
  SELECT part, prefix || next_letter, step + 1, next_letter, applied | bit,
         {_total("docs", "c.mask & (applied | bit) = 0")},
         {_total("docs", _REMOVED)},
         {_total("docs", "c.mask & bit != 0 AND c.mask & applied != 0")},
         {_total("docs", "c.mask = bit")},
         {_total("good", _REMOVED)},
         {_total("toxic", _REMOVED)}
  FROM steps JOIN {{cells}} USING (part) LATERAL VIEW inline(array({_LETTERS})) unused AS next_letter, bit
  WHERE applied & bit = 0
)
SELECT * FROM steps WHERE step > 0 LIMIT ALL
"""


def filter_orders(cells: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, from `mask_cells`.

    Orders that begin alike share the steps of that beginning, so the recursion
    finds each step once; every order then takes the steps of its own prefixes.
    `shapley` is what the step's filter removes, summed over all orders.
    """
    spark = cells.sparkSession
    path = fresh_path(spark, "filter_cells")
    cells.write.parquet(path)
    steps_path = fresh_path(spark, "filter_steps")
    spark.sql(ORDERS, cells=spark.read.parquet(path)).write.parquet(steps_path)
    steps = spark.read.parquet(steps_path)
    whole = steps.where(F.col("step") == len(FILTERS)).select(F.col("part").alias("of"), F.col("prefix").alias("filter_order"))
    every = steps.join(whole, (F.col("part") == F.col("of")) & (F.substring("filter_order", F.lit(1), F.col("step")) == F.col("prefix")))
    removed = every.groupBy(F.col("part").alias("of"), F.col("letter").alias("by")).agg(F.sum("removed").alias("shapley"))
    return every.drop("of").join(removed, (F.col("part") == F.col("of")) & (F.col("letter") == F.col("by"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over all documents, by language."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return filter_orders(mask_cells(failure_masks(docs), read_corpus(spark, data_dir, "labels")))
