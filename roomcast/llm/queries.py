"""The corpus operators, each applied with production parameters to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.exact_duplicates import exact_duplicates
from roomcast.llm.filter_audit import audit_filters, text_failures
from roomcast.llm.language_id import fit_languages, with_language
from roomcast.llm.line_duplicates import drop_shared_lines
from roomcast.llm.mixing import mixed_order
from roomcast.llm.near_duplicates import near_duplicates
from roomcast.llm.page_text import extract_text
from roomcast.llm.personal_data import find_personal_data, span_digests
from roomcast.llm.piece_codec import SPACE, decode_ids, encode_texts, read_model
from roomcast.llm.quality_classifier import fit_quality, with_quality_score
from roomcast.llm.quality_rules import apply_quality_rules
from roomcast.llm.storage import read_documents


def _held_out() -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return near_duplicates(read_documents(spark, base_dir, "doc_id", "text"), shingle_words=4)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a mix that lifts small sources."""
    return mixed_order(read_documents(spark, base_dir, "doc_id", "source"))


def rule_checked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and the verdict on it and its host."""
    return apply_quality_rules(read_documents(spark, base_dir, "doc_id", "text", "source"))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that differ in white space at most."""
    return exact_duplicates(read_documents(spark, base_dir, "doc_id", "text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))


def piece_encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them restores the text."""
    model = read_model()
    decoded = decode_ids(encode_texts(read_documents(spark, base_dir, "doc_id", "text"), model), model)
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit(SPACE), F.lit(" "))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                          (F.col("decoded") == plain).alias("restored"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_documents(spark, base_dir, "doc_id", "text", "lang")
    found = with_language(docs, fit_languages(docs, ~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels that are not held out."""
    docs = read_documents(spark, base_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    scored = with_quality_score(docs, fit_quality(docs, labels, ~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, or terms that reveal it."""
    return span_digests(find_personal_data(read_documents(spark, base_dir, "doc_id", "text")))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because others hold them, and a digest of the rest."""
    kept = drop_shared_lines(read_documents(spark, base_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of them, by language."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    failures = text_failures(read_documents(spark, base_dir, "doc_id", "text", "lang"), labels)
    return audit_filters(failures, list("ABCDE"))
