"""Jobs that put new labels to use and look for wrong ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators import evaluate as E
from crisisflow.operators import models as M
from crisisflow.operators import posts as P
from crisisflow.operators.matching import with_first_keyword
from crisisflow.plans.model_jobs import MODEL_VERSION, dealt, fit_tree_model, training_rows
from crisisflow.plans.post_reports import labelled_distinct
from crisisflow.plans.status_reports import feed_keywords, feed_statuses
from crisisflow.session import fingerprint, fresh_path, input_signature, path_exists, publish, work_path, written
from crisisflow.sources.tables import (LABELLED_POSTS, STATUS_LABELS, STATUS_RAW, TRACKED_KEYWORDS, read_table,
                                       table_path)

_MODEL_INPUT = ["id", "keyword", "text", "target"]


def retrain_on_statuses(spark: SparkSession, data_dir: str, trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Fit the tree model again with labelled statuses among its training
    posts, save it, and compare it with the model of posts alone on held-out
    statuses.

    Statuses are split like posts, by their own ids.  Both models are measured
    on the same held-out statuses, short ones included.
    """
    labels = read_table(spark, data_dir, STATUS_LABELS).select("status_id", "target").distinct()
    labelled = feed_statuses(spark, data_dir, ["text"]).join(labels, "status_id").withColumnRenamed("status_id", "id")
    statuses = written(P.holdout_split(with_first_keyword(labelled, "text", feed_keywords(spark, data_dir))), "labelled_statuses")
    test = statuses.where("split = 'test'")
    posts = written(training_rows(spark, data_dir).where("split = 'train'").select(*_MODEL_INPUT), "training_posts")
    both = written(posts.unionByName(P.min_words_filter(statuses.where("split = 'train'")).select(*_MODEL_INPUT)), "training_posts_and_statuses")
    reports = []
    for name, rows, model in (("posts", posts, fit_tree_model(spark, data_dir, trees)),
                              ("posts_and_statuses", both, _retrained(spark, data_dir, trees, both))):
        quality = E.binary_metrics(M.score(model, test, ["target"]))
        reports.append(quality.select(F.lit(name).alias("model"), F.lit(rows.count()).cast("long").alias("train_rows"),
                                      F.col("n").alias("test_rows"), "accuracy", "precision", "recall", "f1"))
    return reports[0].unionByName(reports[1])


def _retrained(spark: SparkSession, data_dir: str, trees: int, rows: DataFrame) -> PipelineModel:
    """The model fitted on ``rows``, or the saved one if no input has changed."""
    inputs = [input_signature(spark, table_path(data_dir, t)) for t in (LABELLED_POSTS, STATUS_RAW, STATUS_LABELS, TRACKED_KEYWORDS)]
    path = work_path(spark, "models", "retrained", fingerprint(MODEL_VERSION, data_dir, *inputs, trees, M.MODEL_SEED))
    if not path_exists(spark, f"{path}/metadata"):
        model = M.fit_tree_pipeline(dealt(rows), trees)
        publish(spark, lambda folder: model.write().save(folder), path)
    return PipelineModel.load(path)


def label_error_audit(spark: SparkSession, data_dir: str, folds: int = 5, trees: int = M.DEFAULT_TREES) -> DataFrame:
    """Score every labelled post with a model that has not seen it; the further
    the score lies from the label, the likelier the label is wrong.

    Posts with the same wording share a fold, so none is scored by a model that
    learned from its copy.  A fold without other posts to learn from scores 0.5.
    """
    posts = P.holdout_split(labelled_distinct(spark, data_dir).withColumn("form", T.common_form("text")), id_col="form")
    posts = written(posts.select(*_MODEL_INPUT, (F.col("bucket") % folds).alias("fold")), "folds")
    out = fresh_path(spark, "label_error_audit")
    for fold in range(folds):
        unseen = posts.where(F.col("fold") == fold)
        known = P.min_words_filter(posts.where(F.col("fold") != fold))
        if known.isEmpty():
            scored = unseen.select("id", "target", F.lit(0.5).alias("probability"))
        else:
            scored = M.score(M.fit_tree_pipeline(dealt(known), trees), unseen, ["id", "target"])
        scored.select("id", "target", "probability").write.parquet(f"{out}/fold={fold}")
    scores = spark.read.schema("id BIGINT, target INT, probability DOUBLE, fold INT").parquet(out)
    return scores.select("id", "target", "fold", "probability", F.abs(F.col("target") - F.col("probability")).alias("doubt"))
