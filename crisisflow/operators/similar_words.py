"""The words whose vectors point the same way as those of given words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Names compared with all words in one pass, and words compared at a time.
BLOCK_NAMES, BLOCK_WORDS = 1024, 2048


def mean_vectors(phrases: DataFrame, vectors: DataFrame) -> DataFrame:
    """(keyword, vector): the mean of the vectors of a phrase's terms.

    ``phrases`` has keyword and terms.  A phrase with a term that has no
    vector is left out, and so is one whose mean is zero.
    """
    terms = phrases.select("keyword", "terms").distinct().select(
        "keyword", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("pos", "word"))
    # Summed in the terms' order, as floating-point sums depend on it.
    found = (terms.join(vectors.select("word", F.col("vector").cast("array<double>").alias("vector")), "word")
             .groupBy("keyword", "n_terms").agg(F.array_sort(F.collect_list(F.struct("pos", "vector"))).alias("found"))
             .where(F.size("found") == F.col("n_terms")))
    total = F.aggregate(F.slice(F.col("found.vector"), 2, F.greatest(F.size("found") - 1, F.lit(0))), F.col("found")[0]["vector"],
                        lambda total, v: F.zip_with(total, v, lambda a, b: a + b))
    return (found.select("keyword", F.transform(total, lambda x: x / F.col("n_terms")).alias("vector"))
            .where(F.exists("vector", lambda x: x != 0)))


def most_similar_words(names: DataFrame, words: DataFrame, k: int = 10) -> DataFrame:
    """(keyword, rank, word, similarity): the ``k`` words with the highest
    cosine similarity to each name; equal similarities go by word.

    ``names`` (keyword, vector) is a list that people keep, ``words`` (word,
    vector) may be of any length.  Names are sent to the tasks in blocks of a
    fixed size; every task returns its own best ``k`` for each name, and only
    those are shuffled.
    """
    out = "keyword string, word string, similarity double"

    def best_of(block: list[tuple[str, list[float]]]):
        keywords, wanted = [name for name, _ in block], np.array([v for _, v in block], np.float64)
        lengths = np.sqrt((wanted**2).sum(1))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_WORDS):
                    part = batch.slice(start, BLOCK_WORDS)
                    text, found = np.array(part.column(0).to_pylist(), object), []
                    x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(text), -1)
                    # One dimension after another: equal vectors get equal sums, wherever they stand.
                    dots = np.zeros((len(wanted), len(text)))
                    for d in range(x.shape[1]):
                        dots += wanted[:, d, None] * x[:, d]
                    similar = np.clip(dots / (lengths[:, None] * np.sqrt((x**2).sum(1))), -1, 1)
                    for name, row in zip(keywords, similar):
                        least = np.partition(row, -k)[-k] if len(row) > k else -2
                        near = np.flatnonzero(row >= least)
                        found += [(name, text[i], row[i]) for i in sorted(near, key=lambda i: (-row[i], text[i]))[:k]]
                    columns = list(zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64())],
                                                     names=["keyword", "word", "similarity"])

        return search

    candidates = words.where(F.exists("vector", lambda x: x != 0)).select("word", "vector")
    found = names.sparkSession.createDataFrame([], out)
    for block in batched(names.select("keyword", "vector").orderBy("keyword").toLocalIterator(), BLOCK_NAMES):
        found = found.unionByName(candidates.mapInArrow(best_of([tuple(r) for r in block]), out))
    order = Window.partitionBy("keyword").orderBy(F.desc("similarity"), "word")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("keyword", "rank", "word", "similarity"))
