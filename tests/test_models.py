"""Model jobs on the smallest sample, with few trees to stay quick."""

import os

import pytest
from pyspark.sql import functions as F

from crisisflow.plans import model_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_tree_training_report(spark, folder):
    rows = {r.split: r for r in model_jobs.train_boosted_trees(spark, folder, trees=5).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        for v in (r.accuracy, r.precision, r.recall, r.f1, r.auc):
            assert 0.0 <= v <= 1.0
    assert rows["test"].auc > 0.5


def test_batch_scores_and_round_trip(spark, folder):
    scored = model_jobs.batch_score(spark, folder, trees=5)
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | (F.col("prediction") != (F.col("probability") > 0.5).cast("int")))
    assert bad.count() == 0
    rt = model_jobs.model_round_trip(spark, folder, trees=5)
    assert rt.where(F.col("probability") != F.col("reloaded")).count() == 0
    assert rt.count() == scored.count()


def test_no_test_only_word_in_vocabulary(spark, folder):
    from crisisflow.operators import models as M
    model = model_jobs.fit_tree_model(spark, folder, trees=5)
    rows = model_jobs.training_rows(spark, folder)
    train = model.stages[0].transform(rows.where(F.col("split") == "train"))
    train_terms = {t for r in model.stages[1].transform(train).select("terms").collect() for t in r.terms}
    assert set(M.vocabulary(model)) <= train_terms


def test_prefix_of_boosting_equals_smaller_model(spark, folder):
    from crisisflow.operators import models as M
    rows = model_jobs.training_rows(spark, folder).where(F.col("split") == "train").limit(400).cache()
    big = M.tree_pipeline(6).fit(rows)
    small = M.tree_pipeline(3).fit(rows)
    staged = M.staged_probabilities(big, rows, ["id"]).select("id", F.col("probs")[2].alias("p3"))
    direct = M.score(small, rows, ["id"])
    diff = staged.join(direct, "id").where(F.abs(F.col("p3") - F.col("probability")) > 1e-9)
    assert diff.count() == 0


def log_loss(scored, role):
    p = F.least(F.greatest("probability", F.lit(1e-7)), F.lit(1 - 1e-7))
    return scored.where(F.col("role") == role).agg(F.avg(-F.when(F.col("target") == 1, F.log(p)).otherwise(F.log(1 - p)))).first()[0]


def test_best_model_equals_separate_fits(spark, folder):
    from crisisflow.operators import models as M
    candidates = (1, 4, 2)
    rows = model_jobs._selection_rows(spark, folder)
    losses = []
    for trees in candidates:
        fitted = M.fit_tree_pipeline(model_jobs.dealt(rows.where("role = 'fit'")), trees)
        losses.append(log_loss(M.score(fitted, rows, ["role", "target"]), "validation"))
    found = model_jobs.best_model(spark, folder, candidates).orderBy("candidate").collect()
    assert [r.trees for r in found] == list(candidates)
    assert [r.val_log_loss for r in found] == pytest.approx(losses)
    assert [r.chosen for r in found] == [loss == min(losses) for loss in losses]
    curve = {(r.step, r.split): r for r in model_jobs.training_curve(spark, folder, trees=4).collect()}
    assert set(curve) == {(k, split) for k in range(1, 5) for split in ("train", "validation")}
    assert [curve[k, "validation"].loss for k in candidates] == pytest.approx(losses)


def test_staged_plans_do_not_grow_with_the_trees(spark, folder):
    from crisisflow.operators import models as M
    rows = model_jobs.training_rows(spark, folder).limit(50)
    nodes = [M.staged_probabilities(M.fit_tree_pipeline(rows, trees), rows, ["id"])._jdf.queryExecution().optimizedPlan().toString().count("\n") for trees in (2, 9)]
    assert nodes[0] == nodes[1]
