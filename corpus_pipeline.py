"""Turn a raw corpus into token ids, stage by stage.

Each stage works on all documents that the stage before it kept.  A stage is a
function of (spark, docs, base_dir); its result is written as Parquet and read
again as the next stage's documents.  ``base_dir`` also holds the tables labels
and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_ops.llm import decontamination, ngram_join, personal_data, pieces, quality
from retail_ops.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, one with the smallest doc_id.

    Rows are linked by a number of their own, so those that share a doc_id or have
    none are told apart.  Rows without words link with nothing; of those, one
    stays for each doc_id, and all without a doc_id.
    """
    folder = new_run_dir(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    linked = ngram_join.link_texts(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (linked.join(rows.select("row", "doc.doc_id"), "row")
            .groupBy(F.when(~by_id, F.col("component_id")).alias("component"), F.when(by_id, F.col("doc_id")).alias("same_id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row"))
    repeats = rows.select("row").join(kept, "row", "left_anti")
    return rows.join(repeats, "row", "left_anti").select("doc.*")


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redact(docs, personal_data.fit(docs))


def encoded_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them restores its text."""
    table = pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.decode(pieces.encode(docs, table), table).select(
        "doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", redacted_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the last one's result."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
