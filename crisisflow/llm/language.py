"""Language identification of texts that may mix languages.

Every word gets a score per language: the log likelihood of its letter
trigrams. The script of a word narrows the languages down to those that are
written in it. A Viterbi search with a penalty for each change of language
then labels the words, which gives spans; a text's language is the one that
covers most of its letters.

The trigram model is fitted on all labelled texts. Texts that are null or have
no letter are `und` with score 0, and so is everything when no labelled text
was given.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.samples import fold
from crisisflow.llm.tables import read_corpus

UNKNOWN = "und"
#: What a change of language costs, in nats; a word of the wrong script costs more than any word can gain.
SWITCH, WRONG_SCRIPT = 16.0, 60.0
_CELLS = 1 << 16
_SLICE = 1 << 20
#: Unicode ranges of the scripts told apart; letters outside them share one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
}
_LABELS = "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"


def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Script (0: no letter) and lower-case form of each code point, the latter cut to 16 bits."""
    points = [chr(c) for c in range(sys.maxunicode + 1)]
    script = np.full(len(points), len(SCRIPTS) + 1, np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = k
    script[[not c.isalpha() for c in points]] = 0
    lower = np.arange(len(points), dtype=np.uint32)
    for k in np.flatnonzero(script):
        if len(other := points[k].lower()) == 1:
            lower[k] = ord(other)
    # No letter may become 0, which stands for a blank.
    return script, np.where(lower & 0xFFFF, lower & 0xFFFF, 1).astype(np.uint32)


_SCRIPT, _LOWER = _letter_tables()


@dataclass
class Words:
    """The words of some texts: letters' trigram cells, word starts and ends, scripts, and the texts' bounds within the words."""

    cells: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    texts: np.ndarray
    first: np.ndarray


def words_of(texts: list[str | None]) -> Words:
    """Cut texts into runs of letters; positions count code points from the first text on."""
    parts = [t or "" for t in texts]
    points = np.frombuffer((" ".join(parts) + "  ").encode("utf-32-le", "surrogatepass"), "<u4")
    script = _SCRIPT[points]
    letter = np.where(script > 0, _LOWER[points], 0).astype(np.uint64)
    before = np.r_[np.uint64(0), letter[:-1]]
    second = np.where(before > 0, np.r_[np.uint64(0), before[:-1]], 0).astype(np.uint64)
    trigram = (letter << np.uint64(32) | before << np.uint64(16) | second) * np.uint64(0x9E3779B97F4A7C15)
    change = np.flatnonzero(np.diff(np.r_[0, script > 0].astype(np.int8)))
    starts, ends = change[::2], change[1::2]
    first = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return Words((trigram >> np.uint64(48)).astype(np.int64), starts, ends, script[starts], np.searchsorted(starts, first), first)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log likelihood of each trigram cell, and 0 or the cost for each script, by language.
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """A row per word: its log likelihood in each language."""
        if not len(words.starts):
            return np.empty((0, len(self.languages)))
        # A word's trigrams end at each of its letters and at the blank after it.
        edges = np.column_stack([words.starts, words.ends + 1]).ravel()
        return np.add.reduceat(self.trigrams[words.cells], edges)[::2].astype(float) - self.scripts[words.scripts]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts that are small enough to be cut into words together."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and size < _SLICE:
            size += len(texts[stop] or "")
            stop += 1
        yield start, stop
        start = stop


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Fit on all rows of (text, lang) that have both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            own: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                own.setdefault(lang, []).append(text)
            for lang, some in own.items():
                total = counts.setdefault(lang, np.zeros(_CELLS + len(SCRIPTS) + 2, np.int64))
                for start, stop in _slices(some):
                    words = words_of(some[start:stop])
                    inside = np.zeros(len(words.cells) + 1, np.int8)
                    inside[words.starts] += 1
                    inside[words.ends + 1] -= 1
                    total[:_CELLS] += np.bincount(words.cells[np.cumsum(inside[:-1]) > 0], minlength=_CELLS)
                    total[_CELLS:] += np.bincount(words.scripts, minlength=len(SCRIPTS) + 2)
        for lang, total in counts.items():
            # Also a language without any letters is known.
            cells = np.union1d(np.flatnonzero(total), [0])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells)), pa.array(cells), pa.array(total[cells])], names=["lang", "cell", "n"])

    labelled = texts.where("lang is not null and text is not null").select("lang", "text")
    counted = labelled.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for lang, found in counted.toPandas().groupby("lang"):  # at most one row for each language and cell
        counts[lang] = np.zeros(_CELLS + len(SCRIPTS) + 2, np.int64)
        counts[lang][found["cell"]] = found["n"]
    languages = sorted(counts)
    table = np.array([counts[k] for k in languages]).reshape(len(languages), _CELLS + len(SCRIPTS) + 2)
    trigrams = table[:, :_CELLS] + 0.5
    written = table[:, _CELLS:] / np.maximum(1, table[:, _CELLS:].sum(1, keepdims=True)) >= 0.01
    known = written.any(0)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(1, keepdims=True)).T.astype(np.float32), np.where(written | ~known, 0, WRONG_SCRIPT).T)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the path with the highest sum of scores, less `switch` for each change."""
    top = int(scores.sum(0).argmax())
    # The path stays in the best language if no run of words gains more than one
    # change costs by leaving it, nor do a run from the start and one to the end
    # together, as one change joins those two. That settles texts in one language.
    gain = np.cumsum(scores - scores[:, [top]], axis=0)
    lowest = np.minimum.accumulate(np.vstack([np.zeros(gain.shape[1]), gain[:-1]]), axis=0)
    ending = (gain[-1:] - np.vstack([np.zeros(gain.shape[1]), gain[:-1]])).max(initial=0)
    if (gain - lowest).max(initial=0) <= switch and gain.max(initial=0) + ending <= switch:
        return np.full(len(scores), top)
    came = np.empty(scores.shape, np.int64)
    best, stay = np.zeros(scores.shape[1]), np.arange(scores.shape[1])
    for k, row in enumerate(scores):
        leader = int(best.argmax())
        moved = best[leader] - switch
        came[k] = np.where(best >= moved, stay, leader)
        best = np.maximum(best, moved) + row
    path = np.empty(len(scores), np.int64)
    state = int(best.argmax())
    for k in range(len(scores) - 1, -1, -1):
        path[k] = state
        state = came[k, state]
    return path


def _label(model: LanguageModel, words: Words, scores: np.ndarray, k: int) -> tuple[str, float, list[dict]]:
    a, b = words.texts[k], words.texts[k + 1]
    if a == b or not model.languages:
        return UNKNOWN, 0.0, []
    path = best_path(scores[a:b])
    letters = np.bincount(path, (words.ends - words.starts)[a:b], len(model.languages))
    pred = int(letters.argmax())
    total = scores[a:b][path == pred].sum(0)
    sure = 1 / np.exp(np.maximum(total - total[pred], -50)).sum()
    turns = np.r_[0, np.flatnonzero(np.diff(path)) + 1, b - a]
    spans = [{"start": int(words.starts[a + i] - words.first[k]), "end": int(words.ends[a + j - 1] - words.first[k]), "lang": model.languages[path[i]]} for i, j in zip(turns[:-1], turns[1:])]
    return model.languages[pred], float(min(1.0, sure) * letters[pred] / letters.sum()), spans


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and the spans in one language each, for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, stop in _slices(texts):
                words = words_of(texts[start:stop])
                scores = shared.value.word_scores(words) if shared.value.languages else np.empty((len(words.starts), 0))
                langs, sure, spans = zip(*(_label(shared.value, words, scores, k) for k in range(stop - start)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(langs), pa.array(sure, pa.float64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
                    names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, _LABELS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels outside the held-out quarter."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return label_languages(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
