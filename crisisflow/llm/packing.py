"""Packing tokenized documents into training sequences of a fixed length.

Documents are dealt at random into groups, and each group is packed on its own
by one task. A document longer than a sequence first gives whole sequences;
what remains of each is packed first-fit decreasing, where a tournament tree
over the free room of the open sequences finds the first that fits in
logarithmic time. Sequences that are still not nearly full are then taken
apart and cut anew: their tokens fill whole sequences, and the last of them is
cut at powers of two, lengths that a trainer can batch without padding.

A null text is empty and holds only the end id. Rows with equal ids are packed
as documents of their own. Equal rows are numbered, and up to `OPEN_GROUPS` of
them go to different groups, so a repeated document doesn't meet itself in a
sequence. The groups depend on the rows alone, not on the order in which tasks
receive them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.tables import read_corpus
from crisisflow.llm.tokens import encoder, read_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
#: A group ends at so many documents or tokens, whichever comes first.
GROUP_DOCUMENTS, GROUP_TOKENS = 8192, 8 << 20
#: Groups that a task fills at a time; all but the first take only repeated documents.
OPEN_GROUPS = 4
#: The share of padding up to which a sequence stays as it is.
PADDING = 0.01
_OUTPUT_BYTES = 8 << 20
_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, copy long, ids binary"


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """The numbers of the pieces in each bin; every size must be at most `capacity`.

    Leaf k of the tree is the free room of bin k and an inner node the most
    below it, so the first bin with room is found from the root down.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    most = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size, node = sizes[piece], 1
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(piece)
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins


def _sequences(lengths: list[int], capacity: int, padding: float) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length) that hold every token once."""
    rests = []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [(doc, start, capacity)]
        if length > whole:
            rests.append((doc, whole, length - whole))
    loose = []
    for held in first_fit_decreasing([r[2] for r in rests], capacity):
        pieces = [rests[k] for k in held]
        total = sum(p[2] for p in pieces)
        if total & (total - 1) == 0 or capacity - total <= padding * capacity:
            yield pieces
        else:
            loose += pieces
    left = sum(p[2] for p in loose)
    room, sequence = 0, []
    for doc, start, length in loose:
        while length:
            if not room:
                if sequence:
                    yield sequence
                room, sequence = min(capacity, 1 << (left.bit_length() - 1)), []
            take = min(room, length)
            sequence.append((doc, start, take))
            start, length, room, left = start + take, length - take, room - take, left - take
    if sequence:
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, padding: float = PADDING, seed: int = 0) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences; one row per piece of a document.

    `sequence_tokens` must be a power of two. Returns doc_id, start (the
    document's ids before the piece), length, doc_tokens, sequence_id, offset
    (in the sequence), copy (0, 1, ... for equal rows) and ids (unsigned 32-bit,
    little-endian).
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        width, end = tokens.dtype.itemsize, np.array([end_id], tokens.dtype).tobytes()
        number = TaskContext.get().partitionId() << 40
        for ids, copies, data in _groups(batches, tokens, end):
            lengths = [len(d) // width for d in data]
            rows, held = [], 0
            for sequence in _sequences(lengths, sequence_tokens, padding):
                offset = 0
                for doc, start, length in sequence:
                    own = np.frombuffer(data[doc], tokens.dtype, length, start * width).astype("<u4").tobytes()
                    rows.append((ids[doc], start, length, lengths[doc], number, offset, copies[doc], own))
                    offset += length
                    held += len(own)
                number += 1
                if held >= _OUTPUT_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("dealt", F.xxhash64(F.lit(seed), "doc_id", "text"))
            .repartition("dealt").sortWithinPartitions("dealt", "doc_id").select("doc_id", "text")
            .mapInArrow(pack, _PIECE))


def _groups(batches, tokens, end: bytes) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Groups of documents: their ids, copy numbers and token ids."""
    groups = [([], [], []) for _ in range(OPEN_GROUPS)]
    held = [0] * OPEN_GROUPS
    last, copy, encoded = None, 0, b""
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            row = (doc_id, text.as_py())
            if row == last:  # equal rows follow each other
                copy += 1
            else:
                last, copy, encoded = row, 0, tokens.encode(row[1]) + end
            k = copy % OPEN_GROUPS
            for values, value in zip(groups[k], (doc_id, copy, encoded)):
                values.append(value)
            held[k] += len(encoded) // tokens.dtype.itemsize
            if len(groups[k][0]) >= GROUP_DOCUMENTS or held[k] >= GROUP_TOKENS:
                yield groups[k]
                groups[k], held[k] = ([], [], []), 0
    yield from (group for group in groups if group[0])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())],
                                      names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "copy", "ids"])


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, and describe each piece by the CRC-32 of its ids."""
    docs = read_corpus(spark, data_dir, "documents")
    packed = pack_documents(docs, read_tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "copy")
