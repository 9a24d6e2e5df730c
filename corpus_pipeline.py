"""From raw documents to packed training sequences, in five stages.

Documents without a recognisable language go, then those of poor quality; one document of each
group of near-duplicates stays; sources are mixed to their target weights; and the mix is
tokenised and packed. Each stage's result is written as Parquet and read again by the next, so a
lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import jobs, language_id, mixing, packing, quality_model, simhash
from riskfold.llm.common import stored
from riskfold.sources.tables import read_table

#: A language must score so many times what guessing among the learned ones would. Texts without
#: letters don't; nearly all others do, also those that mix two languages.
LEAST_LANGUAGE_LEAD = 1.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised.

    Null and empty texts have none and go. Without any labelled language all documents stay.
    """
    model = language_id.fit_language_model(docs)
    if model is None:
        return docs
    language = model.column(F.col("text"))
    return docs.where(language["score"] >= min(LEAST_LANGUAGE_LEAD / len(model.languages), 0.5))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it judges null texts as empty ones."""
    model = quality_model.fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.column(F.col("text")) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return simhash.one_per_group(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix's token pieces with their place in the training sequences.

    ``ids`` are a piece's token ids as little-endian 32-bit integers.
    """
    return packing.pack(packing.token_pieces(docs, capacity=jobs.SEQUENCE_TOKENS), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
