"""Ready-made queries over stored corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.byte_pair_encoding import encode_documents
from txnflow.llm.jaccard_join import similar_documents
from txnflow.llm.language_id import identify_languages, learn_languages
from txnflow.llm.lexical_search import rank_documents
from txnflow.llm.line_quality import judge_documents
from txnflow.llm.personal_data import personal_data_report
from txnflow.llm.secret_scan import secret_report
from txnflow.llm.sentence_spans import remove_repeated_spans
from txnflow.llm.sequence_packing import pack_documents
from txnflow.llm.source_mixing import mix_sources
from txnflow.llm.vector_search import nearest_vectors
from txnflow.sources.tables import read_table


def byte_pair_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return judge_documents(docs).drop("removed_lines", "key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, picked by id, teaches the models nothing."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = learn_languages(docs.where(~held_out))
    return identify_languages(docs, models).withColumn("held_out", held_out)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all secrets in every document."""
    return secret_report(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs, through any chain of links."""
    return similar_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), size=4, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text decoded from them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return encode_documents(docs, byte_pair_vocabulary(), with_ids=False)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data_report(read_table(spark, folder, "documents", ["doc_id", "text"]))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all sources: one row for each time that a document is read, in shuffled order by pass and place."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that stand earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, folder, "documents", ["doc_id", "text"]))


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    items = read_table(spark, folder, "benchmark", ["item_id", "text"])
    return rank_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), items)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pack_documents(docs, byte_pair_vocabulary(), with_ids=False)
