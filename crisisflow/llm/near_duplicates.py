"""Exact join of documents whose word shingles overlap by 80 percent or more.

The distance is Jaccard's, a metric, and the join works on regions around
pivots. Unrelated texts are all at distance 1 from each other, so document
pivots alone cannot part a corpus. The first pivots are therefore single
shingles: two linked documents share one of their rarest shingles, so each
document joins the regions of as many of its rarest shingles as that takes.
A region with few documents compares all pairs.

A larger region, such as one around thousands of near copies, gets a document
as its pivot, and all its members are compared with that one. Those linked to
it need no links among themselves. The others are compared with each other, and
with those linked documents that the triangle inequality still lets near them.
That happens in blocks of limited size, whose tasks count all overlaps with
matrix products and return only links enough to connect what is linked. Large
regions with nearly the same members, as near copies share many rare shingles,
are joined first.

Documents with equal shingle sets are one class throughout. Candidate pairs are
first held against counts of their shingles in 256 fixed parts of the hash
space, which bound the overlap from above; whole sets travel only for pairs
that pass. Nothing is estimated, and no group is cut off.

Null texts and texts without words have no shingles and are linked with
nothing. Shingles count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crisisflow.llm.components import connected_components
from crisisflow.llm.shingles import mix, shingle_sets
from crisisflow.llm.tables import read_corpus
from crisisflow.session import fresh_path

#: Least similarity, in percent.
SIMILAR = 80
#: Regions with more classes than this get a document as pivot.
REGION = 32
#: Classes and shingles in a block of a large region, on average at most.
BLOCK_CLASSES, BLOCK_SHINGLES = 512, 1 << 20
#: Size of the table of shingle counts, which tells common shingles from rare ones, and of its parts.
_COUNT_BITS, _COUNT_PART = 19, 1 << 13
_FILTER_BITS = 22
_CLASSES = "doc_id long, class long, n_shingles long, profile binary, part int"


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    named = mix(np.array([np.sum(mix(shingles + np.uint64(1))), np.bitwise_xor.reduce(shingles)], np.uint64) + np.array([len(shingles), 7], np.uint64))
    return int(mix(named[:1] * np.uint64(3) + named[1:]).view(np.int64)[0])


def _profile(shingles: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The class of every document, and at the end of a task how often each part of the hash space occurred."""
    counts, seen = np.zeros(1 << _COUNT_BITS, np.uint32), set()
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch.column(1)):
            if not len(shingles):
                rows.append((None, 0, None))
                continue
            name = _class_of(shingles)
            rows.append((name, len(shingles), _profile(shingles).tobytes()))
            if name not in seen:
                seen.add(name)
                np.add.at(counts, (shingles >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), 1)
        names, sizes, profiles = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(profiles, pa.binary()), pa.nulls(len(rows), pa.int32())],
                                         names=["doc_id", "class", "n_shingles", "profile", "part"])
    parts = counts.reshape(-1, _COUNT_PART)
    none = pa.nulls(len(parts), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, pa.array([p.tobytes() for p in parts], pa.binary()), pa.array(range(len(parts)), pa.int32())], names=["doc_id", "class", "n_shingles", "profile", "part"])


def _summed(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(p.as_py(), np.uint32).astype(np.uint64) for p in rows["profile"])
    return pa.table({"part": rows["part"][:1], "counts": pa.array([np.minimum(total, (1 << 24) - 1).astype(np.uint32).tobytes()], pa.binary())})


def _rarest_first(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles in an order that all documents share: by the count of their part of the hash space, then by hash."""
    key = counts[(shingles >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(40) | shingles >> np.uint64(24)
    return shingles[np.argsort(key, kind="stable")]


def _region_pairs(most: int):
    """A task function that turns (region, class) rows, in that order, into pairs to compare.

    Regions of up to `most` classes give all pairs. In a large one the first
    class is paired with all others; those pairs also name the region, as it
    may have more to compare.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []  # classes of the open region; of a large one its pivot
        region, large, last = None, False, None
        out: list[tuple[int, int, int | None]] = []
        for batch in batches:
            regions, classes = (batch.column(c).to_numpy() for c in ("region", "class"))
            # Regions of one row need no look, unless the next or last batch may hold more of them.
            change = np.r_[True, regions[1:] != regions[:-1]]
            alone = change & np.r_[change[1:], False]
            alone[:1] = False
            keep = np.flatnonzero(~alone)
            for r, name in zip(regions[keep].tolist(), classes[keep].tolist()):
                if r != region:
                    if not large:
                        out.extend((a, b, None) for a, b in combinations(held, 2))
                    region, large, held = r, False, [name]
                elif name != last:
                    if large:
                        out.append((held[0], name, r))
                    else:
                        held.append(name)
                        if len(held) > most:
                            out.extend((held[0], b, r) for b in held[1:])
                            large, held = True, held[:1]
                last = name
            if len(out) >= 50_000:
                yield _pair_batch(out)
                out.clear()
        if not large:
            out.extend((a, b, None) for a, b in combinations(held, 2))
        if out:
            yield _pair_batch(out)

    return paired


def _pair_batch(pairs: list[tuple[int, int, int | None]]) -> pa.RecordBatch:
    a, b, region = (np.array(x, dtype=object) for x in zip(*pairs))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(region, pa.int64())], names=["a", "b", "region"])


@F.arrow_udf(DoubleType())
def _least_distance(first: pa.Array, second: pa.Array, a_size: pa.Array, b_size: pa.Array) -> pa.Array:
    """A lower bound of the distance of two sets, from their counts by part of the hash space."""
    if not len(first):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int32) for x in (first, second))
    apart, sizes = np.abs(a - b).sum(1), a_size.to_numpy() + b_size.to_numpy()
    return pa.array(2 * apart / (sizes + apart))


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(class, shingles) of the documents that `wanted` (doc_id, class) names.

    A fixed-size filter of the wanted ids spares all other documents the work
    before the exact join.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << _FILTER_BITS, bool)
        for batch in batches:
            bits[mix(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - _FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["bits"])

    marks = wanted.select("doc_id").coalesce(8).mapInArrow(mark, "bits binary").collect()
    bits = np.bitwise_or.reduce([np.frombuffer(m.bits, np.uint8) for m in marks] or [np.zeros(1 << _FILTER_BITS >> 3, np.uint8)])
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(marked[mix(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - _FILTER_BITS)]))
            ids, texts = batch.column(0), batch.column(1)
            for start in range(0, len(ids), 200):
                found = list(shingle_sets(texts.slice(start, 200)))
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([ids.slice(start, 200), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)], names=["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id long, shingles array<long>").join(wanted, "doc_id").select("class", "shingles")


def shared_counts(values: np.ndarray, rows: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """How many values each row of the first block shares with every row; `rows` names the row of each value, `first` marks rows of the first block."""
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    column = np.cumsum(np.r_[False, values[1:] != values[:-1]])
    # Only values of several rows, one of them in the first block, can be shared.
    useful = (np.bincount(column) > 1) & (np.bincount(column, first[rows]) > 0)
    keep = useful[column]
    rows, column = rows[keep], (np.cumsum(useful) - 1)[column[keep]]
    shared = np.zeros((int(first.sum()), n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, width), np.float32)
        held[rows[a:b], column[a:b] - start] = 1
        shared += held[first] @ held.T
    return shared


def _block_links(similar: int):
    """A function that compares the classes of two blocks and returns links that connect all that are similar."""

    def links(rows: pa.Table) -> pa.Table:
        first = rows["block"].to_numpy() == rows["low"].to_numpy()
        names, lists = rows["class"].to_numpy(), rows["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        shared = shared_counts(lists.flatten().to_numpy(), np.repeat(np.arange(len(names)), sizes), first, len(names)).astype(np.int64)
        link = 100 * shared >= similar * (sizes[first][:, None] + sizes - shared)
        # Each row takes the least label among its partners until nothing changes.
        label, own = np.arange(len(names)), np.flatnonzero(first)
        while True:
            least = np.where(link, label, len(names)).min(1, initial=len(names))
            new = np.minimum(label, np.where(link, np.minimum(least, label[own])[:, None], len(names)).min(0, initial=len(names)))
            new[own] = np.minimum(new[own], least)
            if (new == label).all():
                break
            label = new
        moved = np.flatnonzero(label != np.arange(len(names)))
        return pa.table({"a": pa.array(names[label[moved]], pa.int64()), "b": pa.array(names[moved], pa.int64())})

    return links


def _joined_regions(rest: DataFrame) -> DataFrame:
    """Give regions of (region, class, linked, near) that share members one name, unless that makes them much larger.

    A class counts as linked if it is so in all its regions; classes that are near no unlinked one are left out.
    """
    first = rest.groupBy("class").agg(F.min("region").alias("first"))
    names = rest.join(first, "class").groupBy("region").agg(F.min("first").alias("name"), F.count("*").alias("n"))
    named = rest.join(names, "region")
    total = named.groupBy("name", "class").agg(F.max("n").alias("n")).groupBy("name").agg(F.count("*").alias("total"), F.max("n").alias("widest"))
    named = named.join(total, "name").withColumn("region", F.when(F.col("total") <= 2 * F.col("widest"), F.col("name")).otherwise(F.col("region")))
    return named.groupBy("region", "class").agg(F.min("linked").alias("linked"), F.max("near").alias("near")).where("near").drop("near")


def near_duplicate_components(docs: DataFrame, similar: int = SIMILAR, region: int = REGION) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row of `docs` (doc_id, text).

    Ids must be unique and not null. `similar` is the least similarity in percent; regions of more
    than `region` classes get document pivots.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def kept(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, "near_duplicates", name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    described = kept(docs.mapInArrow(_describe, _CLASSES), "classes")
    members = described.where("part is null").select("doc_id", "class", "n_shingles")
    classes = kept(described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("profile").alias("profile")), "sets")
    parts = described.where("part is not null").select("part", "profile").groupBy("part").applyInArrow(_summed, "part int, counts binary").collect()
    counts = context.broadcast(np.concatenate([np.frombuffer(p.counts, np.uint32) for p in sorted(parts, key=lambda p: p.part)] or [np.zeros(1 << _COUNT_BITS, np.uint32)]))

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies met by one task join their regions once
        for batch in batches:
            pivots, names, held = [], [], 0
            for shingles in shingle_sets(batch.column(0)):
                if not len(shingles) or (name := _class_of(shingles)) in seen:
                    continue
                seen.add(name)
                pivots.append(_rarest_first(shingles, counts.value)[: len(shingles) + 1 + (-similar * len(shingles)) // 100])
                names.append(np.full(len(pivots[-1]), name))
                held += len(names[-1])
                if held > 200_000:
                    yield _region_batch(pivots, names)
                    pivots, names, held = [], [], 0
            if names:
                yield _region_batch(pivots, names)

    open_regions = docs.select("text").mapInArrow(regions, "region long, class long")
    found = open_regions.repartition("region").sortWithinPartitions("region", "class").mapInArrow(_region_pairs(region), "a long, b long, region long")
    found = kept(found.distinct(), "pairs")
    side = lambda x: classes.select(F.col("class").alias(x), F.col("size").alias(f"{x}_size"), F.col("profile").alias(f"{x}_profile"), F.col("doc_id").alias(f"{x}_doc"))
    pairs = (found.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
             .withColumn("distance", F.greatest(_least_distance("a_profile", "b_profile", "a_size", "b_size"), 1 - F.least("a_size", "b_size") / F.greatest("a_size", "b_size")))
             .select("a", "b", "a_size", "b_size", "a_doc", "b_doc", "distance"))
    pairs = kept(pairs, "bounded")
    # A little slack keeps rounding from deciding; the exact test follows.
    close = pairs.where(F.col("distance") <= 1 - similar / 100 + 1e-9)
    wanted = close.select(F.col("a_doc").alias("doc_id"), F.col("a").alias("class")).union(close.select("b_doc", "b")).distinct()
    sets = kept(_sets_of(docs, wanted), "shingles")
    compared = kept(close.select("a", "b", "a_size", "b_size").join(sets.withColumnsRenamed({"class": "a", "shingles": "a_shingles"}), "a")
                    .join(sets.withColumnsRenamed({"class": "b", "shingles": "b_shingles"}), "b")
                    .withColumn("shared", F.size(F.array_intersect("a_shingles", "b_shingles"))).withColumn("all", F.col("a_size") + F.col("b_size") - F.col("shared"))
                    .select("a", "b", (1 - F.col("shared") / F.col("all")).alias("exact"), (100 * F.col("shared") >= similar * F.col("all")).alias("link")), "compared")
    links = compared.where("link").select("a", "b")

    # What large regions leave: members not linked to the pivot, and linked ones that may still be near them.
    rest = found.where("region is not null")
    if not rest.isEmpty():
        rest = kept(rest.join(pairs.select("a", "b", "distance"), ["a", "b"]).join(compared, ["a", "b"], "left")
                    .select("region", F.col("b").alias("class"), F.coalesce("link", F.lit(False)).cast("int").alias("linked"), F.coalesce("exact", "distance").alias("distance")), "rest")
        nearest = rest.where("linked = 0").groupBy("region").agg(F.min("distance").alias("nearest"))
        rest = rest.join(nearest, "region").select("region", "class", "linked", F.expr(f"linked = 0 or distance >= nearest - {1 - similar / 100 + 1e-9}").alias("near"))
        rest = kept(_joined_regions(rest).join(classes.select("class", "doc_id", "size"), "class"), "open")
        sets = kept(_sets_of(docs, rest.select("doc_id", "class").distinct()), "open_shingles")
        # Blocks of unlinked classes meet all blocks of their region, those of linked ones only the unlinked.
        blocks = lambda linked: F.ceil(F.greatest(F.count_if(F.col("linked") == linked) / BLOCK_CLASSES, F.sum(F.when(F.col("linked") == linked, F.col("size")).otherwise(0)) / BLOCK_SHINGLES))
        plan = rest.groupBy("region").agg(blocks(0).alias("unlinked"), blocks(1).alias("others")).where("unlinked > 0")
        dealt = (rest.join(plan, "region").withColumn("block", F.expr("if(linked = 0, pmod(xxhash64(class), unlinked), unlinked + pmod(xxhash64(class), others))"))
                 .withColumn("partner", F.explode(F.expr("sequence(0, if(linked = 0, unlinked + others, unlinked) - 1)")))
                 .select("region", "class", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
        links = links.unionByName(kept(dealt.join(sets, "class").groupBy("region", "low", "high").applyInArrow(_block_links(similar), "a long, b long"), "block_links"))

    components = connected_components(links)
    # Components get their smallest id among the classes, so the copies of a text take part in one join only.
    named = classes.select("class", "doc_id").join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    return members.join(named, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _region_batch(pivots: list[np.ndarray], names: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(pivots).view(np.int64)), pa.array(np.concatenate(names))], names=["region", "class"])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicate_components(read_corpus(spark, data_dir, "documents"))
