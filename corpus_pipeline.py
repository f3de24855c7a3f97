"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns the next stage's documents;
the last returns the places of all pieces in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.mixing import mixed_documents
from plantpulse.llm.near_duplicates import near_duplicate_groups
from plantpulse.llm.packing import pack_documents
from plantpulse.llm.queries import toxicity_model
from plantpulse.llm.secrets import without_secrets
from plantpulse.llm.toxicity import REJECT_SCORE, toxicity_score
from plantpulse.session import stage_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold.

    A null text scores like an empty one. Each row is judged by its own text, so rows that
    repeat an id or a text stay or go on their own.
    """
    score = toxicity_score(F.col("text"), toxicity_model(spark, data_dir))
    return docs.where(score < REJECT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and all others.

    Documents without an id have no group and stay, as do those without text. Of rows that
    repeat both id and text one stays; rows that share an id but not the text are all kept.
    """
    groups = near_duplicate_groups(docs)
    kept = stage_table(groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id")
                       .agg((F.count("*") > 1).alias("repeated")), "kept")
    unique = docs.join(kept.where("NOT repeated"), "doc_id", "left_semi")
    if not kept.where("repeated").isEmpty():
        unique = unique.union(docs.join(kept.where("repeated"), "doc_id", "left_semi")
                             .dropDuplicates(["doc_id", "text"]))
    return unique.select(docs.columns).union(docs.where("doc_id IS NULL"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts; null texts stay null."""
    masked = docs.withColumn("text", without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them.

    The null source is one of the sources. Documents without words take no part of a budget, and
    stay as often as the whole epochs of their source. Rows that repeat an id share a place in the order.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences.

    A null or empty text is a piece of its end token alone, and repeated rows are packed as often as
    they occur.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written once."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
