"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled from them first: word
beginnings and words that are far more frequent in toxic documents than in
others make up a lexicon, and its words are the toxic tokens of toxic
documents. A two-state random field is then trained on the tagged tokens. Its
features are how strongly the lexicon speaks for a word, and the states of
neighbouring words. Beginnings of words let it find inflections that the
sample lacks.

Forward-backward marginals give each word's probability of being toxic. Their
sum and maximum, through a logistic curve fitted on the labels, score the
document; words above one half are returned as spans.

Null texts are empty; a text without lexicon words gets the lowest score. With
no labelled toxic document all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.samples import bounded_sample, fold
from crisisflow.llm.shingles import hash_prefixes, mix, text_slices, word_spans
from crisisflow.llm.tables import read_corpus

#: Labelled documents to learn from, for each label at most.
SAMPLE = 3000
#: Bytes of the word beginnings looked up besides whole words.
BEGINNINGS = (4, 5, 6, 8)
#: A lexicon entry occurs in so many toxic documents and such a share of them at least, and is e to this power more frequent there.
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_LOG_ODDS = 3, 0.01, 3.0
TOXIC_FROM = 0.7
#: Upper bounds of the classes of log odds; class 0 is a word outside the lexicon.
_CLASSES = np.array([4.0, 5.0, 6.0, 7.0])
#: Words outside the lexicon after which the field has forgotten its state.
_FORGETS = 64
_FIT_TASKS = 8
_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LABELS = "doc_id long, score double, toxic_words double, spans array<struct<start:int,end:int,probability:double>>"


@dataclass
class ToxicityModel:
    #: Sorted feature hashes and their classes.
    features: np.ndarray
    classes: np.ndarray
    #: Log weights of the states (clean, toxic) per class, and of their succession.
    emit: np.ndarray
    follow: np.ndarray
    #: Intercept, weight of the summed and of the highest probability.
    curve: np.ndarray

    def words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        """Per text: bytes, starts, ends and classes of its lexicon words, their places among all words, and the number of words."""
        for _, data, bounds in text_slices(texts):
            starts, ends, rows = word_spans(data, bounds, _WORD)
            classes = np.zeros(len(starts), np.int64)
            if len(self.features):
                for hashes in hash_prefixes(data, starts, ends, BEGINNINGS):
                    at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
                    classes = np.maximum(classes, np.where(self.features[at] == hashes, self.classes[at], 0))
            known = np.flatnonzero(classes)
            cuts = np.searchsorted(known, rows)
            for k in range(len(rows) - 1):
                own = known[cuts[k] : cuts[k + 1]]
                yield data[bounds[k] : bounds[k + 1]], starts[own] - bounds[k], ends[own] - bounds[k], classes[own], own - rows[k], int(rows[k + 1] - rows[k])


def _feature_counts(docs: DataFrame) -> DataFrame:
    """For each word and word beginning of `docs` (text, toxic): how many different words follow it in toxic documents, and how many other documents hold it.

    Copies of one toxic document repeat its words in the same places, so they count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = [], []
        for batch in batches:
            labels = batch.column("toxic").to_pylist()
            texts = pc.utf8_lower(batch.column("text").cast(pa.large_string()).fill_null(""))
            for first, data, bounds in text_slices(texts):
                starts, ends, rows = word_spans(data, bounds, _WORD)
                hashes = np.stack(list(hash_prefixes(data, starts, ends, BEGINNINGS)))
                uses = mix(hashes ^ mix(np.r_[hashes[-1, 1:], np.zeros(min(1, len(starts)), np.uint64)]))
                for k in range(len(rows) - 1):
                    own = slice(rows[k], rows[k + 1])
                    if labels[first + k]:
                        toxic.append(np.stack([hashes[:, own].ravel(), uses[:, own].ravel()]))
                    else:
                        other.append(np.unique(hashes[:, own]))
        features, uses = np.concatenate(toxic or [np.empty((2, 0), np.uint64)], axis=1)
        uses, at = np.unique(uses, return_index=True)
        yield from _columns(feature=features[at].view(np.int64), following=uses.view(np.int64), other=np.zeros(len(at), np.int64))
        features, n = np.unique(np.concatenate(other or [np.empty(0, np.uint64)]), return_counts=True)
        yield from _columns(feature=features.view(np.int64), following=None, other=n)

    counted = docs.select("text", "toxic").repartition(_FIT_TASKS).mapInArrow(count, "feature long, following long, other long")
    uses = counted.where("following is not null").distinct().groupBy("feature").agg(F.count("*").alias("toxic"))
    others = counted.where("following is null").groupBy("feature").agg(F.sum("other").alias("other"))
    return uses.join(others, "feature", "left").fillna(0)


def _columns(**columns: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Record batches of limited length from equally long columns; a missing one is null."""
    n = len(columns["feature"])
    for a in range(0, n, 100_000):
        yield pa.RecordBatch.from_arrays([pa.nulls(min(n - a, 100_000), pa.int64()) if c is None else pa.array(c[a : a + 100_000], pa.int64()) for c in columns.values()], names=list(columns))


def _train_field(runs: list[np.ndarray], tags: list[np.ndarray], classes: int, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the random field from token classes and tags, by gradient ascent on the conditional likelihood.

    The runs must be equally long, so all are summed over side by side.
    """
    x, y = np.array(runs), np.array(tags)
    emit, follow = np.zeros((classes, 2)), np.zeros((2, 2))
    n, length = x.shape
    want = (np.zeros_like(emit), np.zeros_like(follow))
    np.add.at(want[0], (x, y), 1)
    np.add.at(want[1], (y[:, :-1], y[:, 1:]), 1)
    moment = [np.zeros_like(emit), np.zeros_like(follow)]
    for step in range(steps):
        e, f = np.exp(emit)[x], np.exp(follow)
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            forward[t] = forward[t - 1] @ f * e[:, t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            backward[t] = (backward[t + 1] * e[:, t + 1]) @ f.T
            backward[t] /= backward[t].sum(1, keepdims=True)
        single = forward * backward
        single /= single.sum(2, keepdims=True)
        pair = forward[:-1, :, :, None] * f * (e.transpose(1, 0, 2)[1:] * backward[1:])[:, :, None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        have = np.zeros_like(emit)
        np.add.at(have, x.T, single)
        for weights, gradient, k in ((emit, want[0] - have - 0.1 * emit, 0), (follow, want[1] - pair.sum((0, 1)) - 0.1 * follow, 1)):
            moment[k] = 0.9 * moment[k] + 0.1 * gradient / np.sqrt(n * length)
            weights += moment[k] / (1 + np.abs(moment[k]))
    return emit, follow


def _outside(model: ToxicityModel) -> np.ndarray:
    """What 0, 1, ... words outside the lexicon between two words do to the states."""
    step = np.exp(model.follow) * np.exp(model.emit[0])
    powers = [np.eye(2)]
    for _ in range(_FORGETS):
        powers.append(powers[-1] @ step / np.abs(powers[-1] @ step).max())
    return np.array(powers)


def marginals(model: ToxicityModel, classes: np.ndarray, places: np.ndarray, words: int, outside: np.ndarray) -> np.ndarray:
    """Probability of being toxic for each lexicon word of one text; the words between are summed over by matrix powers."""
    f, e = np.exp(model.follow), np.exp(model.emit)
    gaps = np.minimum(np.diff(np.r_[-1, places, words]) - 1, _FORGETS)
    forward, backward = np.empty((len(places), 2)), np.empty((len(places), 2))
    state = (e[0] @ outside[gaps[0] - 1] @ f if gaps[0] else np.ones(2)) * e[classes[0]]
    forward[0] = state / state.sum()
    for k in range(1, len(places)):
        state = forward[k - 1] @ outside[gaps[k]] @ f * e[classes[k]]
        forward[k] = state / state.sum()
    state = outside[gaps[-1]] @ np.ones(2)
    backward[-1] = state / state.sum()
    for k in range(len(places) - 2, -1, -1):
        state = outside[gaps[k + 1]] @ (f @ (e[classes[k + 1]] * backward[k + 1]))
        backward[k] = state / state.sum()
    both = forward * backward
    return both[:, 1] / both.sum(1)


def _curve_inputs(probabilities: np.ndarray) -> tuple[float, float, float]:
    return (1.0, float(np.log1p(probabilities.sum())), float(probabilities.max(initial=0)))


def fit_toxicity(docs: DataFrame) -> ToxicityModel:
    """Fit on (doc_id, text, toxic 0/1), a sample that the caller has bounded."""
    docs = docs.where("toxic in (0, 1)")
    n = {r.toxic: r["count"] for r in docs.groupBy("toxic").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("other") + 0.5) / (n.get(0, 0) + 1))
    lexicon = (_feature_counts(docs).where(F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * n.get(1, 0))).withColumn("odds", odds).where(F.col("odds") >= LEAST_LOG_ODDS)
               .select("feature", "odds").toPandas())
    features = lexicon["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    classes = 1 + np.searchsorted(_CLASSES, lexicon["odds"].to_numpy(float)[order])
    model = ToxicityModel(features[order], classes, np.zeros((len(_CLASSES) + 2, 2)), np.zeros((2, 2)), np.array([-50.0, 0, 0]))
    if not len(features):
        return model

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(c.tolist(), p.tolist(), n) for _, _, _, c, p, n in shared.value.words(pc.utf8_lower(batch.column("text").cast(pa.large_string())))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.int32())), pa.array([f[2] for f in found], pa.int32())],
                                             names=["toxic", "classes", "places", "words"])

    told = docs.select("toxic", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(describe, "toxic int, classes array<int>, places array<int>, words int")
    rows = sorted((r.toxic, r.classes, r.places, r.words) for r in told.collect())  # lexicon words of the sample only
    length, runs, tags = 32, [], []
    for toxic, classes, places, words in rows:
        line = np.zeros(-(-max(words, 1) // length) * length, np.int64)
        line[places] = classes
        blocks = line.reshape(-1, length)
        keep = blocks[(blocks.any(1)) | (np.arange(len(blocks)) == 0)]
        runs += list(keep)
        tags += list((keep > 0).astype(np.int64) * toxic)
    model.emit, model.follow = _train_field(runs, tags, len(model.emit))
    outside = _outside(model)
    x = np.array([_curve_inputs(marginals(model, np.array(c), np.array(p), n, outside) if c else np.empty(0)) for _, c, p, n in rows])
    y = np.array([r[0] for r in rows])
    weights = np.zeros(3)
    for _ in range(50):  # Newton steps of a penalised logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * weights)
    model.curve = weights
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, expected number of toxic words, and toxic spans (code points) of every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        outside = _outside(model)
        for batch in batches:
            scores, sums, spans = [], [], []
            for data, starts, ends, classes, places, words in model.words(pc.utf8_lower(batch.column("text").cast(pa.large_string()).fill_null(""))):
                p = marginals(model, classes, places, words, outside) if len(places) else np.empty(0)
                scores.append(1 / (1 + np.exp(-float(np.dot(model.curve, _curve_inputs(p))))))
                sums.append(float(p.sum()))
                toxic = np.flatnonzero(p > 0.5)
                if len(toxic):
                    points = np.cumsum(np.r_[0, (data & 0xC0) != 0x80])
                    spans.append([{"start": int(points[starts[k]]), "end": int(points[ends[k]]), "probability": float(p[k])} for k in toxic])
                else:
                    spans.append([])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(sums, pa.float64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))],
                                             names=["doc_id", "score", "toxic_words", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, _LABELS)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels outside the held-out third."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where((fold("doc_id", 3) != 1) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    # At most SAMPLE ids for each label, so this side is small at any scale.
    chosen = bounded_sample(labels, "doc_id", SAMPLE, "toxic")
    model = fit_toxicity(docs.join(F.broadcast(chosen), "doc_id"))
    return (score_toxicity(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))
