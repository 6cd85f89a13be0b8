"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the k smallest distinct shingle hashes, in order. Merging
the fingerprints of parts gives that of the whole, so parts can be sketched
anywhere. Two fingerprints estimate how alike their texts are (resemblance),
how much of one the other holds (containment), and each how many distinct
shingles its text has. Texts with at most k shingles are compared exactly.

A text without words has an empty fingerprint, which is like another empty one
and unlike all others.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.shingles import shingle_sets
from crisisflow.llm.tables import read_corpus

#: Hashes kept; the standard error of a likeness is at most 1 / (2 * sqrt(K)).
K = 128
_OUTPUT_ROWS = 500
_DESCRIBED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def sketches(texts: pa.Array, k: int = K) -> list[np.ndarray]:
    """The k smallest distinct shingle hashes of every text."""
    return [s[:k].copy() for s in shingle_sets(texts)]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The fingerprint of two parts taken together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated shared part of all distinct shingles of two texts."""
    if not len(a) and not len(b):
        return 1.0
    both = merge(a, b, k)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both)


def distinct_shingles(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**64 / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated part of the first text's distinct shingles that the second one has."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, shared / distinct_shingles(a, k))


def write_sketch(a: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def read_sketch(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint_documents(docs: DataFrame, k: int = K) -> DataFrame:
    """doc_id and fingerprint of every row of `docs` (doc_id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([write_sketch(s) for s in sketches(batch.column(1), k)], pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, "doc_id long, fingerprint string")


def with_next_rows(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal rows into ranges of doc_id, each followed by the first row of the next range.

    Adds `part` (the range) and `borrowed` (whether the row belongs to the next
    one), and returns the rows sorted by both and doc_id within partitions, so
    a task meets every row's successor right after it. The last range is
    followed by the first row of all. Null ids count as the smallest.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"))
    cuts = ids.select(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else []
    cuts = np.unique(np.array(cuts or [], np.int64))

    def part_of(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(cuts, keys, "left")

    @F.arrow_udf("int")
    def part(keys: pa.Array) -> pa.Array:
        return pa.array(part_of(keys.to_numpy(zero_copy_only=False)), pa.int32())

    # One id per range: the rows that the range before it borrows.
    first = [r[0] for r in ids.groupBy(part("doc_id")).agg(F.min("doc_id").alias("first")).select("first").orderBy("first").collect()]
    heads = np.array(first, np.int64)
    previous = part_of(np.roll(heads, 1))

    @F.arrow_udf("array<int>")
    def parts(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        own = part_of(keys)
        at = np.minimum(np.searchsorted(heads, keys), len(heads) - 1)
        return pa.array([[a, int(previous[i])] if heads[i] == key else [a] for a, i, key in zip(own.tolist(), at.tolist(), keys.tolist())], pa.list_(pa.int32()))

    dealt = docs.select("*", F.posexplode(parts(F.coalesce("doc_id", F.lit(-(1 << 63))))).alias("borrowed", "part"))
    return dealt.repartition("part").sortWithinPartitions("part", "borrowed", "doc_id", "text")


def compare_edited(docs: DataFrame, ranges: int | None = None, k: int = K) -> DataFrame:
    """Fingerprint each text, an edited form of it, and compare both and the next document's.

    The edited text has its last half replaced by as much from the start of the
    document with the next higher id (after the last one, the first).
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []  # of one range; the last stays until its successor comes
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc_id", "text"))):
                if rows and (rows[-1][0] != row[0] or rows[-1][1]):
                    yield from _compared(rows, k)
                    rows = []
                if not (rows and rows[-1][1]):
                    rows.append(row)
                if len(rows) > _OUTPUT_ROWS:
                    yield from _compared(rows, k)
                    rows = rows[-1:]
        yield from _compared(rows, k)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return with_next_rows(rows, ranges).select("part", "borrowed", "doc_id", "text").mapInArrow(compare, _DESCRIBED)


def _compared(rows: list[tuple], k: int) -> Iterator[pa.RecordBatch]:
    """Results for all rows but the last, which only serves as a successor."""
    if len(rows) < 2:
        return
    texts = [r[3] for r in rows]
    edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:])]
    own, changed = sketches(pa.array(texts, pa.large_string()), k), sketches(pa.array(edited, pa.large_string()), k)
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[2] for r in rows[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array([write_sketch(s) for s in own[:-1]]), pa.array([write_sketch(s) for s in changed]),
         pa.array([resemblance(a, b, k) for a, b in zip(own, changed)]), pa.array([resemblance(a, b, k) for a, b in zip(own, own[1:])])],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and with the next documents."""
    return compare_edited(read_corpus(spark, data_dir, "documents"))
