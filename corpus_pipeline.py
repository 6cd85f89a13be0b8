"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the stage before it kept, and returns
documents with the same columns; the last returns packed pieces. Stages are
written as Parquet and read again, so a lost executor costs one stage at most.
Rows without a `doc_id` go with the first stage, as nothing could follow them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.llm.language import UNKNOWN, fit_languages, label_languages
from crisisflow.llm.mixing import measure, mix_sources, with_quality_weights
from crisisflow.llm.near_duplicates import near_duplicate_components
from crisisflow.llm.packing import pack_documents
from crisisflow.llm.secrets import fit_formats, redact
from crisisflow.llm.tables import read_corpus
from crisisflow.llm.tokens import read_tokenizer
from crisisflow.session import fresh_path


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that `docs` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language and correct their `lang`; texts without letters go."""
    found = _free_name(docs, "found_lang")
    # Rows that share an id may differ in language, but each id is to be met once.
    labelled = (label_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
                .groupBy("doc_id").agg(F.max_by("lang_pred", F.struct("score", "lang_pred")).alias(found)))
    return docs.join(labelled, "doc_id").select(*(F.col(found).alias("lang") if c == "lang" else F.col(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicate_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind; every document stays."""
    return redact(docs, fit_formats(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document appears as often as the mix takes its words, rounded to whole copies.
    """
    labels = read_corpus(spark, data_dir, "labels")
    taken = mix_sources(with_quality_weights(measure(docs), labels))
    copies = _free_name(docs, "copies")
    # Rows that share an id are taken as often as the most taken of them.
    wanted = taken.groupBy("doc_id").agg(F.max(F.round(F.try_divide("taken", "size"))).cast("int").alias(copies)).where(F.col(copies) > 0)
    return docs.join(wanted, "doc_id").select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copies)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus_pipeline", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
