"""What secret scans learn from the texts: letter pairs and formats."""

import string

import pytest

from crisisflow.llm.automata import infer
from crisisflow.llm.secrets import fit_automata, fit_pairs


def test_pairs_of_every_text_count(spark):
    # Made-up texts: each doubled letter stands in one of 4,026 texts.
    texts = ["abcdefghijklmnopqrstuvwxyz"] * 4000 + [c * 2 for c in string.ascii_lowercase]
    pairs = fit_pairs(spark.createDataFrame([(t,) for t in [*texts, None]], "text string")).reshape(26, 26)
    unseen = [pairs[k, (k + 13) % 26] for k in range(26)]
    assert all(pairs[k, k] > unseen[k] + 0.5 for k in range(26))


def test_every_value_shapes_the_formats(spark):
    # Made-up values: one in 50 has a dash, which 6,000 values show to be as rare in the format.
    values = [f"{k:08d}" if k % 50 else f"{k:07d}-" for k in range(6000)]
    rows = spark.createDataFrame([("assign", v) for v in values], "kind string, value string")
    automaton, mean = fit_automata(rows)["assign"]
    exact = infer(values)
    assert mean == pytest.approx(sum(map(exact.likelihood, values)) / len(values))
    assert {v: automaton.likelihood(v) for v in values[:60]} == pytest.approx({v: exact.likelihood(v) for v in values[:60]})
