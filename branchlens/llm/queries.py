"""The text-corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import (
    bpe_automaton, decontaminate, language_id, language_model, lexical_search, near_dedup, passage_dedup, quality, token_files, toxicity, vector_search,
)
from branchlens.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return bpe_automaton.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _fold(parts: int):
    """A fixed fold number of each document, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three of four folds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(4) != 2))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids, and of the text that they decode to."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    encoded = bpe_automaton.encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    decoded = bpe_automaton.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's ids as token files and lists the documents found in them."""
    files = token_files.write_sequences(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), work_dir(spark))
    found = token_files.read_documents(spark, files)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words_each=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with runs of 50 or more words that occur elsewhere too, and where these are."""
    return passage_dedup.repeated_spans(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, exactly or reworded."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of nine of ten folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, docs.where(_fold(10) != 0))
    return scores.withColumn("held_out", _fold(10) == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from three of four folds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(_fold(4) != 2))
    scored = quality.score_quality(docs.select("doc_id", "text", "lang", "source"), model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the named languages of four of five folds."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(_fold(5) != 0))
    return language_id.tell_languages(docs.select("doc_id", "text"), model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by its terms."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
