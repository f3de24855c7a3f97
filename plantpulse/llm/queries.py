"""The text-corpus jobs over a folder of tables: thin readers around the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.embedding_duplicates import embedding_groups
from plantpulse.llm.importance_sampling import draw_for_target
from plantpulse.llm.language_profiles import LanguageModel, identify_languages, language_profiles
from plantpulse.llm.main_text import page_texts
from plantpulse.llm.mixing import mix_report
from plantpulse.llm.near_duplicates import near_duplicate_groups
from plantpulse.llm.packing import pack_documents
from plantpulse.llm.secrets import secret_report
from plantpulse.llm.toxicity import REJECT_SCORE, ToxicityModel, fit_toxicity, toxicity_score
from plantpulse.llm.url_filter import filter_urls
from plantpulse.llm.web_archives import read_archives, write_archives
from plantpulse.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels and languages are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity scores on the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return fit_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    model = toxicity_model(spark, data_dir)
    return (_table(spark, data_dir, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one kept."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes of every document."""
    return mix_report(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links, its group and whether it is the one kept."""
    return embedding_groups(_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from the archives that it was written to."""
    archives = write_archives(_table(spark, data_dir, "pages"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return filter_urls(_table(spark, data_dir, "pages"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the languages of those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = LanguageModel(language_profiles(docs.where(~held_out(F.col("doc_id")))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts and its place in the quarter drawn by it."""
    return draw_for_target(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
