"""One function per job on the text tables: ``(spark, folder of tables) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.benchmark_overlap import contamination
from tillbook.llm.filter_audit import audit_filters, text_filters
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_copies import near_copies
from tillbook.llm.packing import pack_documents
from tillbook.llm.page_text import extract_main_text
from tillbook.llm.personal_data import find_personal_data, span_digest
from tillbook.llm.quality_classifier import quality_scores
from tillbook.llm.quality_rules import quality_rules
from tillbook.llm.repeated_bytes import content_digest, remove_repeats
from tillbook.llm.sentence_spans import remove_repeated_passages
from tillbook.llm.text_likelihood import text_likelihood


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once byte strings of 200 that repeat anywhere are gone."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return content_digest(remove_repeats(documents, length=200))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs, with the one to keep of each."""
    return near_copies(_table(spark, folder, "documents"), words=2, percent=80)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of sentences that an earlier document already has."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, sentences=2, words=15)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of the ids."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_scores(documents, _table(spark, folder, "labels")).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to train on, in order, with small sources repeated up to twice."""
    return mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"), max_repeats=2.0).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains at least half of, and whether to keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return contamination(documents, _table(spark, folder, "benchmark"), coverage=0.5).drop("text")


def packed_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as matrices of token ids, 2,048 to a row."""
    return pack_documents(_table(spark, folder, "documents"), width=2048)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a language model of four fifths of them."""
    return text_likelihood(_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counted properties of every document, its likeness to documents labelled good, and whether to keep it."""
    good = _table(spark, folder, "labels").where("quality = 1")
    judged = quality_rules(_table(spark, folder, "documents").select("doc_id", "text"), good)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "ratio")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order, and what that costs in labelled documents."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"), text_filters(), copies="E")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has e-mail and IP addresses, card and phone numbers."""
    return span_digest(find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")))
