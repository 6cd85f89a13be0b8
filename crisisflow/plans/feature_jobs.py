"""Feature jobs: word index, id sequences, padding, embeddings, term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.operators import features as FT
from crisisflow.operators import posts as P
from crisisflow.operators.similar_words import mean_vectors, most_similar_words
from crisisflow.plans.post_reports import both_files_distinct, labelled_distinct, longest_text
from crisisflow.session import (fingerprint, fresh_path, input_signature, path_exists, publish,
                                work_path)
from crisisflow.sources.keywords import load_keyword_list
from crisisflow.sources.tables import (LABELLED_POSTS, TRACKED_KEYWORDS, WORD_VECTOR_LINES, read_table,
                                       table_path)
from crisisflow.sources.text_lines import read_numbered_lines

SEQUENCE_LENGTH = 100
INDEX_VERSION = "index-v2"


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training words numbered from 1 by falling frequency; 0 is padding.

    The fitted index is written once per input under the shared folder and
    read back by every job that encodes posts with it.
    """
    src = table_path(data_dir, LABELLED_POSTS)
    path = work_path(spark, "word_index", fingerprint(INDEX_VERSION, src, input_signature(spark, src)))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        index = FT.fit_word_index(labelled_distinct(spark, data_dir))
        publish(spark, lambda folder: index.write.parquet(folder), path)
    return spark.read.parquet(path)


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered word ids of every post of both files, unknown words dropped."""
    index = word_index(spark, data_dir)
    posts = both_files_distinct(spark, data_dir)
    return FT.encode_sequences(posts, index, ["source", "id"])


def pad_pre(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Id sequences left-padded with zeros to ``length`` (last ids kept)."""
    seqs = encode_sequences(spark, data_dir)
    return seqs.select("source", "id", FT.pad_pre(F.col("seq"), length).alias("padded"))


def pad_post(spark: SparkSession, data_dir: str, length: int | None = None) -> DataFrame:
    """Id sequences right-padded to the longest post's token count."""
    if length is None:
        length = longest_text(spark, data_dir).first()["n_tokens"]
    seqs = encode_sequences(spark, data_dir)
    return seqs.select("source", "id", FT.pad_post(F.col("seq"), int(length)).alias("padded"))


def word_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return FT.parse_word_vectors(read_table(spark, data_dir, WORD_VECTOR_LINES))


def word_vector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 100-float vector per word (last valid line wins).

    Rejected lines are written with their line_no under the shared folder.
    """
    vectors, rejects = word_vectors(spark, data_dir)
    rejects.write.parquet(fresh_path(spark, "word_vector_load", "rejects"))
    return vectors


def keyword_expansion(spark: SparkSession, data_dir: str, vectors_path: str, k: int = 10) -> DataFrame:
    """Further words to track: the ``k`` nearest to each tracked keyword by
    their pretrained vectors, which are read from a text file.

    Rejected lines are written with their line_no under the shared folder.
    """
    vectors, rejects = FT.parse_word_vectors(read_numbered_lines(spark, vectors_path))
    rejects.write.parquet(fresh_path(spark, "keyword_expansion", "rejects"))
    path = fresh_path(spark, "keyword_expansion", "vectors")
    vectors.select("word", "vector").write.parquet(path)
    vectors = spark.read.parquet(path)
    keywords = load_keyword_list(read_table(spark, data_dir, TRACKED_KEYWORDS, spread=False))
    tracked = keywords.select(F.explode("terms").alias("word")).distinct()
    return most_similar_words(mean_vectors(keywords, vectors), vectors.join(tracked, "word", "left_anti"), k)


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretrained vectors aligned with word ids; zeros for padding and misses."""
    vectors, _ = word_vectors(spark, data_dir)
    return FT.embedding_matrix(word_index(spark, data_dir), vectors)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the training vocabulary, and of its token mass, with a vector."""
    vectors, _ = word_vectors(spark, data_dir)
    index = word_index(spark, data_dir)
    found = index.join(vectors.select("word"), "word", "left_semi").select("freq")
    idx = index.agg(F.count(F.lit(1)).alias("words"), F.sum("freq").alias("token_mass"))
    cov = found.agg(F.count(F.lit(1)).alias("covered"),
                    F.coalesce(F.sum("freq"), F.lit(0)).alias("covered_mass"))
    a, b = idx.first(), cov.first()
    words, mass = int(a["words"]), int(a["token_mass"] or 0)
    covered, covered_mass = int(b["covered"]), int(b["covered_mass"])
    return spark.createDataFrame(
        [(words, covered, mass, covered_mass,
          covered / words if words else 0.0, covered_mass / mass if mass else 0.0)],
        "words BIGINT, covered BIGINT, token_mass BIGINT, covered_mass BIGINT, "
        "word_share DOUBLE, mass_share DOUBLE")


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position of each left-padded sequence with its word vector."""
    padded = pad_pre(spark, data_dir)
    return FT.embed_sequences(padded, embedding_matrix(spark, data_dir), ["source", "id"])


def max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, the maximum of every vector dimension over its positions.

    Equal to pooling ``embed_sequences``, but computed from each post's
    distinct word ids, so no row per padded position is materialised.
    """
    padded = pad_pre(spark, data_dir)
    return FT.max_pool_sequences(padded, embedding_matrix(spark, data_dir), ["source", "id"])


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per labelled post; vocabulary from the training split only."""
    posts = P.holdout_split(labelled_distinct(spark, data_dir))
    counts = FT.bag_of_words(posts, ["id", "split"], "text", F.col("split") == "train")
    return counts.select("id", "split", "term", "n")


# ------------------------------------------- expected-result SQL (DuckDB)

_INDEX_TOKENS = ("list_filter(string_split(regexp_replace(lower(text), "
                 "'[!\"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~\\t\\n]', ' ', 'g'), ' '), lambda t: t <> '')")

# Words of the distinct labelled posts ranked by frequency, then first (id, position).
WORD_INDEX_SQL = f"""
WITH p AS (SELECT DISTINCT id, text FROM labelled_posts),
t AS (SELECT id, {_INDEX_TOKENS} AS toks FROM p),
w AS (SELECT id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS word FROM t),
g AS (SELECT word, count(*) AS freq, min(id) AS fid,
             arg_min(pos, (id, pos)) AS fpos FROM w GROUP BY word)
SELECT word, CAST(row_number() OVER (ORDER BY freq DESC, fid, fpos) AS INTEGER) AS word_id, freq FROM g
"""

# Term counts per labelled post with the vocabulary of the train split.
BAG_OF_WORDS_SQL = """
WITH p AS (SELECT DISTINCT id, text,
                  CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER) < 30
                       THEN 'test' ELSE 'train' END AS split FROM labelled_posts),
t AS (SELECT id, split, unnest(regexp_extract_all(lower(text), '[\\pL\\pN_]{2,}')) AS term FROM p),
c AS (SELECT id, split, term, CAST(count(*) AS INTEGER) AS n FROM t GROUP BY id, split, term)
SELECT id, split, term, n FROM c WHERE term IN (SELECT term FROM c WHERE split = 'train')
"""
