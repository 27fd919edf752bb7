"""Jobs over stored corpus tables: each takes (spark, base_dir) and returns its whole result.

``base_dir`` holds the tables as ``<name>.parquet``: documents (doc_id, text, lang,
source), labels (doc_id, quality), benchmark (item_id, text) and embeddings
(vec_id, embedding).  Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names, unless another folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.llm import (
    decontamination,
    embedding_join,
    language_model,
    ngram_join,
    periodic_runs,
    personal_data,
    quality,
    ranked_search,
    secrets,
    sharding,
    source_mix,
    spans,
    token_files,
)
from retail_ops.operators.ranking import running_total
from retail_ops.session import new_run_dir, work_root


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    work_root(spark)  # checkpoints go to the shared folder
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Which of ``divisor`` equal parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, so that leaked test data can be taken out before training."""
    return decontamination.find_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a third of the documents is never learned from and measures accuracy."""
    docs, held_out = _table(spark, base_dir, "documents"), _remainder(3) == 1
    model = quality.fit(docs, _table(spark, base_dir, "labels"), usable=~held_out)
    return quality.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds each document; a tenth is held out from the model."""
    scored = language_model.score_documents(_table(spark, base_dir, "documents"), _remainder(10) != 0)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.link_texts(_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each vector belongs to; one vector of each group is kept."""
    return embedding_join.link_embeddings(_table(spark, base_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, and each document's place in its shard."""
    return sharding.kd_tree_shards(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _digest(found: Column) -> Column:
    return F.sha2(spans.listed(found), 256)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs)).select("doc_id", "base_spans", "all_spans")
    counts = [spans.count(F.col("base_spans"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, _digest(F.col("base_spans")).alias("base_sha256"),
                        spans.listed(F.col("all_spans")).alias("spans"))


def stored_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as compressed token-id files and index what they hold."""
    with open(_tokenizer_file("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as file:
        tokenizer = file.read()
    docs, folder = _table(spark, base_dir, "documents"), new_run_dir(spark, "token_files")
    token_files.write_token_files(docs, folder, tokenizer, end_id=1)
    return token_files.ids_crc32(token_files.read_token_files(spark, folder))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, and where they stand, with linked parts of credentials."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    counts = [spans.count(F.col("base_spans"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, _digest(F.col("base_spans")).alias("base_sha256"),
                        spans.listed(F.col("all_spans")).alias("spans"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item, to see what the corpus says about it."""
    return ranked_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each of ``docs``: how many, the longest, and checksums of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = periodic_runs.collapse_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _weights_in_turn(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in the order of their names, the one without a name last."""
    numbered = running_total(sources.withColumn("all", F.lit(0)), ["all"], [F.col("source").asc_nulls_last()], F.lit(1), "before")
    return numbered.select("source", "source_size", (F.col("before") % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training mix in which every third source weighs double and every third triple, with the words taken of each document."""
    return source_mix.mix_sources(_table(spark, base_dir, "documents"), _weights_in_turn)
