"""Training, scoring and evaluation jobs for the incident classifiers.

Fitted models are saved under the shared folder, keyed by the data folder and
the parameters, and loaded again by the scoring jobs (batch and streaming),
so a model is fitted once per input and every consumer scores with the same
saved pipeline.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.operators import evaluate as E
from crisisflow.operators import models as M
from crisisflow.operators import posts as P
from crisisflow.plans.post_reports import labelled_distinct, unlabelled
from crisisflow.session import (fingerprint, fresh_path, input_signature, path_exists, publish,
                                work_path, written)
from crisisflow.sources.tables import LABELLED_POSTS, table_path

MODEL_VERSION = "trees-v4"


def _abs(data_dir: str) -> str:
    """The data folder with the signature of its labelled posts, so saved
    models are refitted when the training data change."""
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    spark = SparkSession.getActiveSession()
    return f"{folder}@{input_signature(spark, table_path(folder, LABELLED_POSTS))}"


def training_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Distinct labelled posts with three or more words, with their split."""
    kept = P.min_words_filter(labelled_distinct(spark, data_dir))
    return P.holdout_split(kept, seed=seed).select(*P.POST_COLUMNS, "bucket", "split")


def dealt(rows: DataFrame) -> DataFrame:
    """Training rows spread over the cluster by id, so that all cores clean texts."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "id")


def tree_model_path(spark: SparkSession, data_dir: str, trees: int) -> str:
    return work_path(spark, "models", "boosted_trees",
                     fingerprint(MODEL_VERSION, _abs(data_dir), trees, M.MODEL_SEED))


def fit_tree_model(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES,
                   rows: DataFrame | None = None) -> PipelineModel:
    """Fit the tree pipeline on the train split, or load it if already saved."""
    path = tree_model_path(spark, data_dir, trees)
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    rows = rows if rows is not None else training_rows(spark, data_dir)
    model = M.fit_tree_pipeline(dealt(rows.where(F.col("split") == "train")), trees)
    publish(spark, lambda folder: model.write().save(folder), path)
    return PipelineModel.load(path)


def _split_quality(scored: DataFrame) -> DataFrame:
    metrics = E.grouped_binary_metrics(scored, ["split"])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="target",
                                              metricName="areaUnderROC", numBins=0)
    aucs = []
    for split in ("train", "test"):
        part = scored.where(F.col("split") == split).select(
            F.col("probability").cast("double"), F.col("target").cast("double"))
        aucs.append((split, float(evaluator.evaluate(part)) if part.limit(1).count() else 0.0))
    auc_df = scored.sparkSession.createDataFrame(aucs, "split STRING, auc DOUBLE")
    return metrics.join(auc_df, "split").select(
        "split", "n", "accuracy", "precision", "recall", "f1", "auc")


def train_boosted_trees(spark: SparkSession, data_dir: str,
                        trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Clean, filter and split the labelled posts, count words, fit boosted
    trees, and report accuracy, precision, recall, F1 and AUC per split.

    Saves the fitted pipeline (cleaner, vocabulary, trees) and writes the
    metrics and the test confusion matrix next to it.
    """
    rows = written(training_rows(spark, data_dir), "training_rows")
    model = fit_tree_model(spark, data_dir, trees, rows)
    scored = written(M.score(model, rows, ["id", "target", "split"]), "training_scores")
    quality = _split_quality(scored)
    out = tree_model_path(spark, data_dir, trees) + "_report"
    quality.write.mode("overwrite").parquet(f"{out}/metrics")
    E.confusion_matrix(scored.where(F.col("split") == "test")).write.mode("overwrite").parquet(
        f"{out}/test_confusion")
    return spark.read.parquet(f"{out}/metrics")


def batch_score(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Probability and label of every held-out labelled post."""
    rows = training_rows(spark, data_dir)
    model = fit_tree_model(spark, data_dir, trees)
    test = rows.where(F.col("split") == "test")
    return M.score(model, test, ["id", "target"]).select("id", "target", "probability", "prediction")


def score_unlabelled_file(spark: SparkSession, data_dir: str,
                          trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Score every post of the unlabelled file with the saved model and write
    the predictions; short posts are scored too."""
    model = fit_tree_model(spark, data_dir, trees)
    posts = P.distinct_posts(unlabelled(spark, data_dir))
    out = fresh_path(spark, "score_unlabelled_file")
    M.score(model, posts, ["id"]).write.parquet(out)
    return spark.read.parquet(out)


def model_round_trip(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Save the fitted model to a fresh folder, load it in a new session and
    score again: (id, probability, reloaded)."""
    model = fit_tree_model(spark, data_dir, trees)
    test = training_rows(spark, data_dir).where(F.col("split") == "test")
    before = M.score(model, test, ["id"]).select("id", "probability")
    path = fresh_path(spark, "model_round_trip")
    model.write().save(path)
    fresh = spark.newSession()
    loaded = PipelineModel.load(path)
    if M.vocabulary(loaded) != M.vocabulary(model):
        raise AssertionError("loaded vocabulary differs from the saved one")
    test2 = training_rows(fresh, data_dir).where(F.col("split") == "test")
    after = M.score(loaded, test2, ["id"]).select("id", F.col("probability").alias("reloaded"))
    return before.join(after, "id")


# ----------------------------------------------------------- model selection

def _selection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split rows, with validation taken from them by a seed-1 bucket."""
    rows = training_rows(spark, data_dir).where(F.col("split") == "train").drop("bucket")
    from crisisflow.functions.hashing import seeded_bucket
    return rows.withColumn("role", F.when(seeded_bucket(1, F.col("id"), 100) < 20, "validation")
                           .otherwise("fit"))


def _selection_model(spark: SparkSession, data_dir: str, trees: int,
                     rows: DataFrame) -> PipelineModel:
    path = work_path(spark, "models", "selection",
                     fingerprint(MODEL_VERSION, _abs(data_dir), trees, M.MODEL_SEED))
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = M.fit_tree_pipeline(dealt(rows.where(F.col("role") == "fit")), trees)
    publish(spark, lambda folder: model.write().save(folder), path)
    return PipelineModel.load(path)


def best_model(spark: SparkSession, data_dir: str,
               candidates: tuple[int, ...] = (5, 10, 20, 40)) -> DataFrame:
    """Validation log loss of each candidate tree count; the lowest is chosen
    and only that model is saved.

    Boosting with a fixed seed grows trees one after another, so the first k
    trees of the largest candidate are the k-tree candidate: one fit scores
    every candidate.
    """
    rows = written(_selection_rows(spark, data_dir), "selection_rows")
    model = _selection_model(spark, data_dir, max(candidates), rows)
    staged = M.staged_probabilities(model, rows, ["role", "target"])
    quality = {(r["step"], r["role"]): r["loss"]
               for r in M.staged_quality(staged, "role").collect()}
    losses = [quality.get((k, "validation"), float("nan")) for k in candidates]
    best = min(range(len(candidates)), key=lambda i: (losses[i], i))
    if candidates[best] == max(candidates):
        chosen = model
    else:
        chosen = M.fit_tree_pipeline(dealt(rows.where(F.col("role") == "fit")), candidates[best])
    chosen.write().overwrite().save(work_path(
        spark, "models", "best", fingerprint(MODEL_VERSION, _abs(data_dir), candidates)))
    return spark.createDataFrame(
        [(i, int(k), float(losses[i]), i == best) for i, k in enumerate(candidates)],
        "candidate INT, trees INT, val_log_loss DOUBLE, chosen BOOLEAN")


def training_curve(spark: SparkSession, data_dir: str, trees: int = 40) -> DataFrame:
    """Loss and accuracy after each boosting step, for fit and validation rows."""
    rows = written(_selection_rows(spark, data_dir), "selection_rows")
    model = _selection_model(spark, data_dir, trees, rows)
    staged = M.staged_probabilities(model, rows, ["role", "target"])
    q = M.staged_quality(staged, "role")
    return q.select("step", F.when(F.col("role") == "fit", "train").otherwise("validation")
                    .alias("split"), "loss", "accuracy")


def keyword_model_quality(spark: SparkSession, data_dir: str,
                          trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Per decoded keyword, the tree model's accuracy, precision, recall and
    F1 on the held-out labelled posts, to see where alerts are most and least
    trustworthy and to tune thresholds per keyword."""
    rows = training_rows(spark, data_dir).where(F.col("split") == "test")
    model = fit_tree_model(spark, data_dir, trees)
    scored = M.score(model, rows.withColumn("kw", P.decoded_keyword()), ["id", "target", "kw"])
    return E.grouped_binary_metrics(scored.withColumnRenamed("kw", "keyword"), ["keyword"]).select(
        "keyword", "n", "accuracy", "precision", "recall", "f1")
