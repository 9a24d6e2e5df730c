"""Ready-made jobs over a folder with the tables ``documents``, ``labels`` and ``pages``.

Models learn from a fixed part of the documents, chosen by a checksum of the id, and judge all of
them; ``held_out`` marks those they never learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (
    imatch, language_id, main_text, mixing, packing, phrases, quality_model, quality_rules, simhash,
    spelling, toxicity, url_filter, warc)
from riskfold.llm.common import id_remainder
from riskfold.session import run_folder
from riskfold.sources.tables import read_table

#: Weights that sources take in turn, and the mix's size as a share of all words.
MIX_WEIGHTS, MIX_SHARE, MOST_COPIES = [3.0, 1.0, 2.0], 1.5, 2
SEQUENCE_TOKENS = 1024
#: (host, path, verdict) of the rules for page addresses.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _learned_from(rows: DataFrame, parts: int, held_out: int) -> DataFrame:
    return rows.where(id_remainder(F.col("doc_id"), parts) != held_out)


def _held_out(parts: int, held_out: int) -> Column:
    return F.coalesce(id_remainder(F.col("doc_id"), parts) == held_out, F.lit(False)).alias("held_out")


def _judged(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    language = language_id.fit_language_model(_learned_from(docs, 5, 0))
    model = toxicity.fit_toxicity_model(docs, _learned_from(labels, 5, 0), language)
    return _judged(docs, _held_out(5, 0), model.column(F.col("text")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(_learned_from(docs, 3, 1))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(3, 1), "language.lang_pred", "language.score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_model.fit_quality_model(docs, _learned_from(labels, 3, 1))
    return _judged(docs, _held_out(3, 1), model.column(F.col("text")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), capacity=SEQUENCE_TOKENS)
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(sums, SEQUENCE_TOKENS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    folder = run_folder(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprint of every document, and how well it survives an edit of a quarter of the text."""
    docs = read_table(spark, tables_dir, "documents")
    return imatch.edit_resistance(docs.select("doc_id", "text"), imatch.lexicon(docs))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address rules allow or block each page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of every document, its failed rules, and what the policy decides."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("web-1").alias("kept"), "failures")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without what its site repeats around it."""
    return main_text.main_texts(read_table(spark, tables_dir, "pages"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the documents' words, one word in about 199 having lost a letter on purpose."""
    words = spelling.word_counts(read_table(spark, tables_dir, "documents"), misspell_every=199)
    return spelling.spelling_groups(words)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's strongest collocations among phrases of two to five words."""
    return phrases.collocations(phrases.frequent_phrases(read_table(spark, tables_dir, "documents")))
