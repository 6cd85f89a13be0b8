"""Secret scans: fixed patterns, and formats learned from what they find.

Three patterns find credentials whose form or context gives them away:
assignments to a password-like name, access key ids, and long hexadecimal
strings. Their values label examples of each kind, from which probabilistic
automata are inferred (see `automata`). Every other token of 8 characters or
more is then scored by the automata; one that is about as likely as the
examples is a secret too, such as a password hash that stands without its name.
Formats do not tell random letters from words in capitals, so a token without
digits must also have letters that follow each other unlike those of the texts.

Spans count code points, and their ends are exclusive. Null texts are empty.
Where the texts hold no examples of a kind, nothing is added for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.automata import Automaton, count_prefixes, count_steps, merge_states, weighted
from crisisflow.llm.tables import read_corpus
from crisisflow.session import fresh_path

#: Kinds of the fixed patterns; learned spans are named after the kind that their format resembles.
KINDS = ("assign", "access", "hex")
LEARNED = tuple(f"like_{kind}" for kind in KINDS)
#: A beginning that fewer than one in so many values of a kind share gets no state of its own.
VALUES_PER_STATE = 2000
#: How far below the examples' own mean likelihood a token may lie.
SLACK = 0.15
LEAST_LENGTH = 8
#: Tokens whose kind one process remembers.
REMEMBERED = 200_000
#: Words are so many times as common as secrets without digits.
WORDS_PER_SECRET = 1000
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}+")
_DIGIT = re.compile("[0-9]")
_SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, start of the value) of each match of the fixed patterns, in order."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def letter_pairs(text: str) -> np.ndarray:
    """The number (26 x first + second) of each pair of neighbouring ASCII letters, ignoring case."""
    letters = np.frombuffer(text.encode("ascii", "replace").lower(), np.uint8).astype(np.int64) - ord("a")
    known = (letters >= 0) & (letters < 26)
    return (letters[:-1] * 26 + letters[1:])[known[:-1] & known[1:]]


@dataclass
class SecretFormats:
    #: For each learned kind, its automaton and the lowest likelihood of its members.
    automata: dict[str, tuple[Automaton, float]]
    #: How much likelier each letter pair is in the texts than among random letters, as a logarithm.
    pairs: np.ndarray
    met: dict[str, str | None] = field(default_factory=dict, repr=False)

    def resembles(self, token: str) -> str | None:
        """The learned kind that the token most likely belongs to, if any."""
        if token not in self.met:
            if len(self.met) >= REMEMBERED:
                self.met.clear()
            self.met[token] = self._kind(token)
        return self.met[token]

    def _kind(self, token: str) -> str | None:
        best = max(((a.likelihood(token) - least, kind) for kind, (a, least) in self.automata.items()), default=(-1.0, ""))
        if best[0] < 0 or not _DIGIT.search(token) and self.pairs[letter_pairs(token)].sum() > -np.log(WORDS_PER_SECRET):
            return None
        return best[1]

    def scan(self, text: str | None) -> list[dict]:
        """All spans of a text by start, then kind."""
        if not text:
            return []
        found = pattern_spans(text)
        spans = [(start, kind, end) for start, kind, end, _ in found]
        if self.automata:
            taken = iter([*sorted((start, end) for start, _, end in spans), (len(text) + 1, len(text) + 1)])
            start, end = next(taken)
            for m in _TOKEN.finditer(text):
                while end <= m.start():
                    start, end = next(taken)
                if m.end() <= start and (kind := self.resembles(m[0])):
                    spans.append((m.start(), len(KINDS) + LEARNED.index(kind), m.end()))
        return [{"kind": (*KINDS, *LEARNED)[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]


def fit_pairs(docs: DataFrame) -> np.ndarray:
    """Learn from all of `docs` (text) which letters follow each other outside known secrets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(26 * 26, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                parts, done = [], 0
                for start, _, end, _ in pattern_spans(text):
                    parts.append(text[done:start])
                    done = max(done, end)
                counts += np.bincount(letter_pairs(" ".join([*parts, text[done:]])), minlength=26 * 26)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(26 * 26)), pa.array(counts)], names=["pair", "n"])

    found = docs.where("text is not null").select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(26 * 26)
    for row in found.collect():
        counts[row.pair] = row.n
    counts = counts.reshape(26, 26)
    # Where a letter is rare, the next one is as likely as in all texts.
    single = (counts.sum(0) + 0.5) / (counts.sum() + 13)
    return np.log(26 * (counts + 13 * single) / (counts.sum(1, keepdims=True) + 13)).ravel()


def _counted(values: DataFrame, count: Callable[[str, list[str]], dict[tuple[int, str], int]]) -> DataFrame:
    """kind, place, symbol and n: the sums of what `count` finds in the values of each kind."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list[str]] = {}
            for kind, value in zip(*(c.to_pylist() for c in batch.columns)):
                own.setdefault(kind, []).append(value)
            rows = [(kind, *place, n) for kind, some in own.items() for place, n in count(kind, some).items()]
            types = (pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["kind", "place", "symbol", "n"])

    return values.select("kind", "value").mapInArrow(counts, "kind string, place long, symbol string, n long").groupBy("kind", "place", "symbol").agg(F.sum("n").alias("n"))


def _by_kind(counts: DataFrame) -> dict[str, dict[tuple[int, str], int]]:
    found: dict[str, dict[tuple[int, str], int]] = {}
    for row in counts.collect():
        found.setdefault(row.kind, {})[row.place, row.symbol] = row.n
    return found


def fit_automata(values: DataFrame) -> dict[str, tuple[Automaton, float]]:
    """For each kind in `values` (kind, value), an automaton learned from all its values, and their mean likelihood.

    Only counts by state reach the driver, and their number doesn't grow with the values.
    """
    least = F.lit(0)
    for row in values.groupBy("kind").count().collect():
        least = F.when(F.col("kind") == row.kind, row["count"] // VALUES_PER_STATE).otherwise(least)
    states = {kind: merge_states(found) for kind, found in _by_kind(_counted(values, lambda _, some: count_prefixes(some)).where(F.col("n") >= least)).items()}
    steps = _by_kind(_counted(values, lambda kind, some: count_steps(states[kind], some)))
    automata = {kind: weighted(states[kind], steps[kind]) for kind in sorted(states)}

    @F.pandas_udf("double")
    def likelihood(kinds: pd.Series, some: pd.Series) -> pd.Series:
        return pd.Series([automata[kind].likelihood(value) for kind, value in zip(kinds, some)], dtype=float)

    scored = values.select("kind", likelihood("kind", "value").alias("likelihood"))
    means = {row.kind: row.mean for row in scored.groupBy("kind").agg(F.avg("likelihood").alias("mean")).collect()}
    return {kind: (automaton, means[kind]) for kind, automaton in automata.items()}


def fit_formats(docs: DataFrame) -> SecretFormats:
    """Learn the format of each kind of credential from all values that the fixed patterns find in `docs` (text)."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(KINDS[kind], text[value:end]) for text in batch.column(0).to_pylist() for _, kind, end, value in pattern_spans(text)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())], names=["kind", "value"])

    path = fresh_path(docs.sparkSession, "secret_values")
    docs.where("text is not null").select("text").mapInArrow(values, "kind string, value string").distinct().write.parquet(path)
    automata = fit_automata(docs.sparkSession.read.parquet(path))
    return SecretFormats({f"like_{kind}": (automaton, mean - SLACK) for kind, (automaton, mean) in automata.items()}, fit_pairs(docs))


def scan_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """doc_id and spans (kind, start, end) by start, then kind, for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shared.value.scan(t) for t in batch.column(1).to_pylist()], kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _SPANS)


def redact(docs: DataFrame, formats: SecretFormats, column: str = "text") -> DataFrame:
    """`docs` with every secret in `column` replaced by its kind in angle brackets; other columns and all rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask(t, shared.value.scan(t)))

    return docs.withColumn(column, masked(column))


def mask(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]]) if parts else text


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every document.

    The digest covers the fixed patterns' spans; `spans` also has the learned ones.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, fit_formats(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(_written(fixed), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
