import itertools
import re

import pytest

from crisisflow.llm.filter_audit import failure_masks, filter_orders, mask_cells

DOCS = "doc_id long, text string, lang string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def plain_failures(docs):
    """For each (doc_id, text, lang): the letters of the filters that it fails."""
    failures = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        failures.append({letter for letter, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), copy)) if fails})
    return failures


def plain_audit(docs, labels):
    """Apply the filters one after another, in every order."""
    failures = plain_failures(docs)
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    rows, totals = [], {}
    for part in {lang or "" for _, _, lang in docs}:
        own = [(i, f) for (i, _, lang), f in zip(docs, failures) if (lang or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                earlier = sum(letter in f for _, f in own) - len(gone)
                left = [(i, f) for i, f in left if letter not in f]
                totals[part, letter] = totals.get((part, letter), 0) + len(gone)
                rows.append((part, order, step, len(left), len(gone), earlier, sum(f == {letter} for _, f in own),
                             sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
    return sorted((*r, totals[r[0], r[1][r[2] - 1]]) for r in rows)


def audit(spark, docs, labels):
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS)
    return filter_orders(mask_cells(failure_masks(table), spark.createDataFrame(labels, LABELS)))


def test_audit_equals_filtering_in_every_order(spark):
    many = " ".join(f"word{k}" for k in range(120))
    texts = [many, many, many + " &", many + "\x0b\x1c\x85\xa0 | " + "A" * 200, "same " * 150, "same " * 150, "", None, None, "ONE", "x" * 200_000, "é\U0001f600 Z"]
    docs = [(k, text, ("en", "de", None, "")[k % 4]) for k, text in enumerate(texts)]
    docs += [docs[1], (None, many, "en"), (None, "alone", "en"), (0, "other text of the same id", "en")]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, None), (4, 1, 1), (5, None, 1), (None, 1, 1), (999, 1, 1)]
    assert sorted(map(tuple, audit(spark, docs, labels).collect())) == plain_audit(docs, labels)


def test_more_parts_than_the_usual_row_limit_of_recursion(spark):
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "100")
    try:
        assert audit(spark, [(1, "a", "en"), (2, "b", "de")], []).count() == 2 * 600
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)


def test_no_documents(spark):
    assert audit(spark, [], []).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_masks_of_whole_tables(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "lang")
    rows = [tuple(r) for r in docs.collect()]
    mask = lambda letters: sum(1 << "ABCDE".index(letter) for letter in letters)
    expected = sorted((i, lang or "", mask(f)) for (i, _, lang), f in zip(rows, plain_failures(rows)))
    assert sorted(map(tuple, failure_masks(docs).collect())) == expected
