"""Token ids as binary record files with an offset index for shuffled reads.

`write_records` encodes documents and writes TFRecord files: each record is
framed by its length and masked CRC-32C checksums of the length and the data.
The data is the document's id (8 bytes) and its token ids, 2 bytes each where
the vocabulary allows it and 4 otherwise, all little-endian. The files hold
the documents in ascending id order, shard by shard. The index, a Parquet
table beside them, has a row for each record, so a trainer can read records in
any order with `read_records`.

A task writes a file under a name of its own, and the index names only files
of tasks that were committed; after a lost executor the repeated task writes a
new file, and what the lost one left is never read.

Null texts are empty and get the end id alone. Null ids come first and are
read back as null; repeated rows stay repeated. Other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisisflow.llm.checksums import crc32c, masked
from crisisflow.llm.tables import read_corpus
from crisisflow.llm.tokens import encoder, read_tokenizer
from crisisflow.session import fresh_path

END_ID = 1
_NO_ID = -(1 << 63)
_WRITE_BYTES = 4 << 20
_INDEX = "doc_id long, shard int, file string, offset long, bytes long, width int, first_token long, n_tokens long"
_RECORD = "doc_id long, shard int, first_token long, ids binary"


def _frame(data: list[bytes]) -> list[bytes]:
    """The records, each with its length before it and checksums of both."""
    lengths = [len(d).to_bytes(8, "little") for d in data]
    checks = [masked(crc32c(x)).astype("<u4").tobytes() for x in (lengths, data)]
    return [b"".join((n, checks[0][4 * k : 4 * k + 4], d, checks[1][4 * k : 4 * k + 4])) for k, (n, d) in enumerate(zip(lengths, data))]


def write_records(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID, shards: int | None = None) -> str:
    """Write `docs` (doc_id, text) as record files under `folder`; returns the path of the index table.

    `folder` must be storage that every executor reaches. `shards` is the
    number of files, by default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        tokens = encoder(shared.value)
        width, end = tokens.dtype.itemsize, np.array([end_id], tokens.dtype).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:05d}-{uuid.uuid4().hex}.tfrecord"
        offset = first = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for ids, data in _payloads(batches, tokens, end):
                framed = _frame(data)
                sizes, counts = np.array([len(x) for x in framed]), np.array([(len(x) - 8) // width for x in data])
                out.write(b"".join(framed))
                n = len(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([width] * n, pa.int32()), pa.array(first + np.cumsum(counts) - counts), pa.array(counts)],
                    names=["doc_id", "shard", "file", "offset", "bytes", "width", "first_token", "n_tokens"])
                offset, first = offset + int(sizes.sum()), first + int(counts.sum())

    index = f"{folder}/index"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, _INDEX).write.parquet(index))
    return index


def _payloads(batches, tokens, end: bytes) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and record data of the documents, some megabytes at a time."""
    ids, data, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            data.append((_NO_ID if doc_id is None else doc_id).to_bytes(8, "little", signed=True) + tokens.encode(text.as_py()) + end)
            held += len(data[-1])
            if held >= _WRITE_BYTES:
                yield ids, data
                ids, data, held = [], [], 0
    if ids:
        yield ids, data


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name: doc_id, shard, first_token, ids (unsigned 32-bit, little-endian).

    The rows may be any part of the index in any order. A record whose
    checksums do not fit its data stops the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            cells = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            start = 0
            while start < batch.num_rows:
                stop, held = start, 0
                data = []
                while stop < batch.num_rows and held < _WRITE_BYTES:
                    if cells["file"][stop] != name:
                        if source:
                            source.close()
                        name = cells["file"][stop]
                        source = store.open_input_file(f"{root}/{name}")
                    source.seek(cells["offset"][stop])
                    data.append(source.read(cells["bytes"][stop]))
                    held += len(data[-1])
                    stop += 1
                for whole, framed in zip(_frame([d[12:-4] for d in data]), data):
                    if whole != framed:
                        raise ValueError(f"damaged record in {name}")
                ids = [np.frombuffer(d, f"<u{w}", offset=20, count=(len(d) - 24) // w).astype("<u4").tobytes() for d, w in zip(data, cells["width"][start:stop])]
                doc_ids = [int.from_bytes(d[12:20], "little", signed=True) for d in data]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None if i == _NO_ID else i for i in doc_ids], pa.int64()), pa.array(cells["shard"][start:stop], pa.int32()), pa.array(cells["first_token"][start:stop], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "shard", "first_token", "ids"])
                start = stop
        if source:
            source.close()

    return index.select("file", "offset", "bytes", "width", "shard", "first_token").mapInArrow(read, _RECORD)


def record_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to record files and describe each record as read back.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as unsigned 32-bit little-endian integers).
    """
    folder = fresh_path(spark, "token_records")
    docs = read_corpus(spark, data_dir, "documents")
    index = spark.read.parquet(write_records(docs, read_tokenizer("word_bpe_49k.json", tokenizer_dir), folder))
    # One row per shard file, so the running total over shards stays small.
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = shards.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before"))
    return (read_records(index, folder).join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
