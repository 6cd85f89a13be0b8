"""The recurrent classifier, and sequence models trained elsewhere."""

import numpy as np
import pytest
from crisisflow.operators.sequence_scoring import score_sequences


def test_sequences_of_the_wrong_length_are_errors(spark):
    padded = spark.createDataFrame([(1, [0, 2]), (2, [1, 1]), (3, [1])], "id int, padded array<int>")
    rows = score_sequences(padded, lambda: lambda ids: ids.sum(1) / 4.0, 2, ["id"]).orderBy("id").collect()
    assert [(r.probability, r.prediction, r.error) for r in rows] == [(0.5, 0, None), (0.5, 0, None), (None, None, "bad_length")]
