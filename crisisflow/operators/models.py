"""MLlib pipelines for the incident classifiers.

The tree model is one ``PipelineModel``: the text cleaner (a persistable
transformer around the Column rules), a tokenizer, the bag-of-words
vocabulary and the boosted trees.  Saving it saves the whole path from raw
post to probability, so batch scoring and the streams use exactly the
training features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions.cleaning import keyword_text_column
from crisisflow.functions.stopwords import english_stop_words
from crisisflow.functions.text import WORD_CHAR
from crisisflow.operators.boosting import SparseBoostedTrees
from crisisflow.operators.evaluate import clipped_log_loss
from crisisflow.session import fresh_path

# Default tree settings: learning rate, depth, rows per leaf, candidate
# features per split and row subsample; the tree count is a parameter.
TREE_DEFAULTS = dict(stepSize=0.1, maxDepth=9, minInstancesPerNode=2,
                     featureSubsetStrategy="8", subsamplingRate=0.9)
DEFAULT_TREES = 20
MODEL_SEED = 42
VOCAB_UNCAPPED = 1 << 30


class KeywordTextCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the model text: the cleaned, decoded keyword then the cleaned text
    (links and digits dropped, clitics split, letters and digits kept, stop
    words dropped, lower-cased, Porter2-stemmed)."""

    keywordCol = Param(Params._dummy(), "keywordCol", "keyword column",
                       typeConverter=TypeConverters.toString)
    textCol = Param(Params._dummy(), "textCol", "text column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column",
                      typeConverter=TypeConverters.toString)
    stopWords = Param(Params._dummy(), "stopWords", "case-sensitive stop words",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, keywordCol: str = "keyword", textCol: str = "text",
                 outputCol: str = "model_text", stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(keywordCol="keyword", textCol="text", outputCol="model_text",
                         stopWords=list(english_stop_words()))
        kwargs = self._input_kwargs
        if kwargs.get("stopWords") is None:
            kwargs.pop("stopWords", None)
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = keyword_text_column(self.getOrDefault(self.keywordCol),
                                  self.getOrDefault(self.textCol),
                                  self.getOrDefault(self.stopWords))
        return dataset.withColumn(self.getOrDefault(self.outputCol), col)


def tree_pipeline(trees: int = DEFAULT_TREES, seed: int = MODEL_SEED,
                  label_col: str = "target", vocab_size: int = VOCAB_UNCAPPED,
                  min_df: float = 1.0, **overrides) -> Pipeline:
    """Cleaner -> term tokenizer -> bag-of-words -> boosted trees.

    The vocabulary is uncapped by default (every train term).  Its terms are
    held in the fitted model on the driver, so very large corpora should set
    ``min_df`` or ``vocab_size``.
    """
    params = {**TREE_DEFAULTS, **overrides}
    return Pipeline(stages=[
        KeywordTextCleaner(outputCol="model_text"),
        RegexTokenizer(inputCol="model_text", outputCol="terms", gaps=False,
                       pattern=WORD_CHAR + "{2,}", toLowercase=True, minTokenLength=1),
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=vocab_size, minDF=min_df),
        SparseBoostedTrees(labelCol=label_col, featuresCol="features", maxIter=trees, seed=seed, **params),
    ])


def fit_vocabulary(counter: CountVectorizer, terms: DataFrame) -> CountVectorizerModel:
    """What ``counter.fit`` gives, but with equally frequent terms in code
    point order.  Trees draw features by their number, so with an order that
    changes from run to run, so would the model."""
    column, least = counter.getInputCol(), counter.getMinDF()
    if least < 1:
        least *= terms.count()
    # A term's first occurrence in a post counts the post.
    place = F.posexplode(F.transform(column, lambda term, place: F.struct(term.alias("term"), (F.array_position(column, term) == place + 1).alias("first"))))
    found = (terms.select(place.alias("place", "found")).groupBy("found.term")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("found.first").alias("posts")).where(F.col("posts") >= least)
             .orderBy(F.desc("n"), "term").limit(counter.getVocabSize()))
    return CountVectorizerModel.from_vocabulary([r.term for r in found.select("term").collect()], column, counter.getOutputCol())


def fit_tree_pipeline(rows: DataFrame, trees: int = DEFAULT_TREES, seed: int = MODEL_SEED,
                      label_col: str = "target", **overrides) -> PipelineModel:
    """Fit ``tree_pipeline`` stage by stage, caching the featurized rows.

    The vocabulary and the trees both read the terms; caching them keeps the
    text cleaning (with its stemming UDF) to one pass.  Rows are told apart by
    all their columns, so equal rows give equal models in any order.
    """
    cleaner, tokenizer, counter, booster = tree_pipeline(trees, seed, label_col, **overrides).getStages()
    terms = tokenizer.transform(cleaner.transform(rows)).select(label_col, F.xxhash64(*rows.columns).alias("row"), "terms").cache()
    try:
        counts = fit_vocabulary(counter, terms)
        trees_model = booster.fit(counts.transform(terms).select(label_col, "row", "features"))
    finally:
        terms.unpersist()
    return PipelineModel(stages=[cleaner, tokenizer, counts, trees_model])


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted pipeline: (keep..., probability, prediction)."""
    out = model.transform(rows)
    p = positive_probability()
    return out.select(*keep, p.alias("probability"),
                      (p > 0.5).cast("int").alias("prediction"))


def tree_stage(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def vocabulary(model: PipelineModel) -> list[str]:
    return list(model.stages[2].vocabulary)


@dataclass(frozen=True)
class PackedTrees:
    """All nodes of an ensemble in arrays.  A leaf has itself as both children."""

    used: np.ndarray  # the features that any split looks at, sorted
    feature: np.ndarray  # by node: the split's feature, as a place in `used`
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # by node: its prediction times the tree's weight
    roots: np.ndarray
    depth: int


def pack_trees(model: PipelineModel) -> PackedTrees:
    """The trees of a fitted pipeline, from the node table that MLlib saves."""
    gbt, spark = tree_stage(model), SparkSession.getActiveSession()
    path = fresh_path(spark, "packed_trees")
    gbt.write().save(path)
    split = F.col("nodeData.split")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
    ).toPandas().sort_values(["treeID", "id"])
    tree, own = nodes["treeID"].to_numpy(), np.arange(len(nodes))
    roots = np.flatnonzero(nodes["id"].to_numpy() == 0)
    leaf = nodes["leftChild"].to_numpy() < 0
    used, feature = np.unique(np.where(leaf, -1, nodes["feature"].to_numpy()), return_inverse=True)
    child = lambda side: np.where(leaf, own, roots[tree] + nodes[side].to_numpy())
    return PackedTrees(used, feature, np.where(leaf, 0.0, nodes["threshold"].to_numpy(float)), child("leftChild"), child("rightChild"),
                       nodes["prediction"].to_numpy() * np.array(gbt.treeWeights)[tree], roots, gbt.getMaxDepth())


def staged_probabilities(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., probs): the probability of class 1 after each boosting step.

    All trees are walked together, one level at a time, for many rows at once,
    so the plan has the same size for any number of trees.
    """
    features = rows
    for stage in model.stages[:-1]:
        features = stage.transform(features)
    vector = F.unwrap_udt("features")
    # A dense vector has values for all places.
    indices = F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, place: place))
    inputs = features.select(*keep, indices.alias("indices"), vector["values"].alias("values"))
    trees = pack_trees(model)
    used, feature, threshold, left, right, value = trees.used, trees.feature, trees.threshold, trees.left, trees.right, trees.value
    roots, depth, cells = trees.roots, trees.depth, 1 << 22

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, cells // (len(used) + len(roots)))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                places, values = part.column(part.num_columns - 2), part.column(part.num_columns - 1)
                row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
                index = places.flatten().to_numpy()
                column = np.minimum(np.searchsorted(used, index), len(used) - 1)
                seen = used[column] == index
                table = np.zeros((len(part), len(used)))
                table[row[seen], column[seen]] = values.flatten().to_numpy()[seen]
                node = np.repeat(roots[None, :], len(part), axis=0)
                for _ in range(depth):
                    goes_left = np.take_along_axis(table, feature[node], 1) <= threshold[node]
                    node = np.where(goes_left, left[node], right[node])
                margins = value[node].cumsum(1)
                steps = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * len(roots), margins.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], steps], names=[*keep, "margins"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.select(*keep).schema.fields)
    return inputs.mapInArrow(walk, f"{schema}, margins array<double>").select(
        *keep, F.transform("margins", lambda m: 1 / (1 + F.exp(-2 * m))).alias("probs"))


def staged_quality(staged: DataFrame, group_col: str, label_col: str = "target") -> DataFrame:
    """(step, group, loss, accuracy) from ``staged_probabilities`` output."""
    ex = staged.select(group_col, label_col, F.posexplode("probs").alias("_i", "p"))
    y = F.col(label_col)
    return ex.groupBy((F.col("_i") + 1).cast("int").alias("step"), group_col).agg(
        F.avg(clipped_log_loss(F.col("p"), y)).alias("loss"),
        F.avg(((F.col("p") > 0.5).cast("int") == y).cast("double")).alias("accuracy"))
