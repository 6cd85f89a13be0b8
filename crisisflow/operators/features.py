"""Word index, id sequences, padding, embeddings and bag-of-words counts.

Lookups that a single-machine pipeline would do in a Python dict are joins
here.  The word index and vector tables are broadcast only after their row
count is checked; above the bound the planner shuffles and adaptive query
execution splits skewed (frequent-word) partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators.ranking import global_row_number
from crisisflow.session import VECTOR_BROADCAST_ROWS, bounded_broadcast

VECTOR_DIM = 100
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def fit_word_index(texts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(word, word_id, freq): words numbered from 1 by falling frequency, ties
    to the word that appears first (smaller id, then smaller position).

    The rank is a global row number over (freq desc, first id, first pos),
    computed by range, so no single task sees the whole vocabulary.
    """
    toks = texts.select(F.col(id_col).alias("_id"),
                        F.posexplode(T.index_tokens(text_col)).alias("_pos", "word"))
    words = toks.groupBy("word").agg(
        F.count(F.lit(1)).alias("freq"),
        F.min(F.struct(F.col("_id"), F.col("_pos"))).alias("_first"))
    words = words.select("word", "freq", F.col("_first._id").alias("_fid"),
                         F.col("_first._pos").alias("_fpos"))
    ranked = global_row_number(words, [F.desc("freq"), F.asc("_fid"), F.asc("_fpos")], "word_id")
    return ranked.select("word", F.col("word_id").cast("int").alias("word_id"), "freq")


def encode_sequences(posts: DataFrame, index: DataFrame, key_cols: list[str],
                     text_col: str = "text") -> DataFrame:
    """(keys..., seq): word ids of each post's tokens in order; unknown
    tokens are dropped and a post with no known token keeps its row with []."""
    words = index.select("word", "word_id")
    vocab = bounded_broadcast(words)
    if vocab is not words:
        # The lookup moves no tokens, so posts are dealt by key before it: a text is smaller than its list of ids and positions.
        posts = posts.select(*key_cols, text_col).repartition(*key_cols)
    toks = posts.select(*key_cols, F.posexplode_outer(T.index_tokens(text_col)).alias("_pos", "word"))
    joined = toks.join(vocab, "word", "left")
    grouped = joined.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(
            F.when(F.col("word_id").isNotNull(), F.struct(F.col("_pos"), F.col("word_id"))))).alias("_p"))
    return grouped.select(*key_cols, F.transform("_p", lambda p: p["word_id"]).alias("seq"))


def pad_pre(seq: Column, length: int) -> Column:
    """Left-pad with 0 to ``length``; a longer sequence keeps its last ids."""
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(length)), seq)
    return F.slice(padded, -length, length)


def pad_post(seq: Column, length: int | Column) -> Column:
    """Right-pad with 0 to ``length``; a longer sequence keeps its last ids."""
    length_col = length if isinstance(length, Column) else F.lit(length)
    padded = F.concat(seq, F.array_repeat(F.lit(0), length_col))
    start = F.greatest(F.size(seq) - length_col, F.lit(0)) + 1
    return F.slice(padded, start, length_col)


def parse_word_vectors(lines: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """Parse 'word v1 ... vdim' lines; returns (vectors, rejects).

    vectors: (word, vector ARRAY<FLOAT>, line_no), the valid line with the
    highest line_no per word.  rejects: (line_no, line, reason).
    """
    parts = F.split(F.col("line"), " ", -1)
    nums = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    # The cast alone would also take NaN, hexadecimal and suffixed numbers.
    number = lambda x: F.when(x.rlike(DECIMAL), x.try_cast("float"))
    floats = F.transform(nums, lambda x: F.when(F.abs(number(x)) < float("inf"), number(x)))
    parsed = lines.select("line_no", "line", F.get(parts, 0).alias("word"),
                          (F.size(parts) - 1).alias("_n"), floats.alias("vector"))
    ok = (~T.is_blank("line") & (F.col("_n") == dim)
          & F.forall("vector", lambda v: v.isNotNull()))
    reason = (F.when(T.is_blank("line"), "blank")
              .when(F.col("_n") != dim, "wrong_count")
              .otherwise("not_a_number"))
    rejects = parsed.where(~ok).select("line_no", "line", reason.alias("reason"))
    valid = parsed.where(ok)
    best = valid.groupBy("word").agg(F.max_by(F.struct("vector", "line_no"), "line_no").alias("_b"))
    vectors = best.select("word", F.col("_b.vector").alias("vector"),
                          F.col("_b.line_no").alias("line_no"))
    return vectors, rejects


def embedding_matrix(index: DataFrame, vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """(word_id, word, found, vector): one row per id 0..V; row 0 is padding.

    Words match vectors by exact spelling; a word without a vector, and the
    padding row, get ``dim`` zeros.
    """
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    joined = index.select("word_id", "word").join(
        bounded_broadcast(vectors.select("word", F.col("vector").alias("_v")), VECTOR_BROADCAST_ROWS),
        "word", "left")
    rows = joined.select("word_id", "word", F.col("_v").isNotNull().alias("found"),
                         F.coalesce(F.col("_v"), zeros).alias("vector"))
    pad = index.sparkSession.range(1).select(
        F.lit(0).alias("word_id"), F.lit(None).cast("string").alias("word"),
        F.lit(False).alias("found"), zeros.alias("vector"))
    return pad.unionByName(rows)


def found_vectors(matrix: DataFrame) -> tuple[DataFrame, bool]:
    """(word_id, vector) of the words with a pretrained vector, and whether they
    are few enough to be broadcast.  The others have zeros, and grow in number
    with the posts, so they are left out of joins."""
    found = matrix.where("found").select("word_id", "vector")
    vectors = bounded_broadcast(found, VECTOR_BROADCAST_ROWS)
    return vectors, vectors is not found


def embed_sequences(padded: DataFrame, matrix: DataFrame, key_cols: list[str],
                    dim: int = VECTOR_DIM) -> DataFrame:
    """(keys..., pos, word_id, vector): every position of each padded sequence
    with its vector.  Padding (id 0, the most frequent key by far) never
    enters a join that shuffles; it gets zeros directly."""
    pos = padded.select(*key_cols, F.posexplode("padded").alias("pos", "word_id"))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    cols = [*key_cols, F.col("pos").cast("int").alias("pos"), "word_id", F.coalesce("vector", zeros).alias("vector")]
    vectors, in_place = found_vectors(matrix)
    if in_place:
        return pos.where(F.col("word_id").isNotNull()).join(vectors, "word_id", "left").select(*cols)
    pads = pos.where(F.col("word_id") == 0).withColumn("vector", zeros)
    words = pos.where(F.col("word_id") != 0).join(vectors, "word_id", "left")
    return pads.select(*cols).unionByName(words.select(*cols))


def _dimension_max(df: DataFrame, key_cols: list[str], dim: int, extra=()) -> DataFrame:
    """Per key, the maximum of each vector dimension, as ``dim`` plain max
    aggregates: partial aggregation runs before the shuffle, so one row per
    key and partition crosses the network instead of every vector."""
    aggs = [F.max(F.col("vector")[d]).alias(f"_d{d}") for d in range(dim)]
    return df.groupBy(*key_cols).agg(*aggs, *extra)


def max_pool(embedded: DataFrame, key_cols: list[str], dim: int = VECTOR_DIM) -> DataFrame:
    """(keys..., pooled): per dimension, the maximum over a post's positions."""
    grouped = _dimension_max(embedded, key_cols, dim)
    return grouped.select(*key_cols, F.array(*[F.col(f"_d{d}") for d in range(dim)]).alias("pooled"))


def bag_of_words(posts: DataFrame, key_cols: list[str], text_col: str,
                 train_filter: Column) -> DataFrame:
    """(keys..., term, n): term counts per post, restricted to the vocabulary
    of the posts selected by ``train_filter``."""
    terms = posts.select(*key_cols, train_filter.alias("_train"),
                         F.explode(T.bag_terms(text_col)).alias("term"))
    counts = terms.groupBy(*key_cols, "_train", "term").agg(F.count(F.lit(1)).cast("int").alias("n"))
    vocab = counts.where("_train").select("term").distinct()
    return counts.join(vocab, "term", "left_semi").select(*key_cols, "term", "n")


def max_pool_sequences(padded: DataFrame, matrix: DataFrame, key_cols: list[str],
                       dim: int = VECTOR_DIM) -> DataFrame:
    """(keys..., pooled): the same result as ``max_pool(embed_sequences(...))``
    without materialising one row per position.

    Only the distinct non-padding ids of a post are looked up; a post with
    any padding position also takes 0 into each maximum.
    """
    ids = padded.select(
        *key_cols,
        F.array_distinct(F.filter("padded", lambda x: x != 0)).alias("_ids"),
        F.exists("padded", lambda x: x == 0).alias("_has_pad"))
    ex = ids.select(*key_cols, "_has_pad", F.explode_outer("_ids").alias("word_id"))
    zeros = F.when(F.col("word_id").isNotNull(), F.array_repeat(F.lit(0.0).cast("float"), dim))
    vectors, _ = found_vectors(matrix)
    joined = ex.join(vectors, "word_id", "left").withColumn("vector", F.coalesce("vector", zeros))
    grouped = _dimension_max(joined, key_cols, dim, [F.max("_has_pad").alias("_has_pad")])
    zero = F.lit(0.0).cast("float")

    def pooled(d):
        v = F.col(f"_d{d}")
        return F.when(F.col("_has_pad"), F.greatest(F.coalesce(v, zero), zero)).otherwise(v)
    return grouped.select(*key_cols, F.array(*[pooled(d) for d in range(dim)]).alias("pooled"))
