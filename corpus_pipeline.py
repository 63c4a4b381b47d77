"""From raw documents to token ids: the cleaning stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns
of ``documents``; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm import decontaminate, line_dedup, quality, sentencepiece_bpe, simhash
from trellis.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores 0.3 or more."""
    model = quality.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), Workspace(spark, "quality"))
    return docs.where(quality.score_column(F.col("text"), model) >= 0.3)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that at least three documents share, but for the copy in the largest id."""
    marked = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs), "__keep")
    done = marked.withColumn("__done", line_dedup.cleaned(F.col("text"), F.col("__keep")))
    text = F.when(F.col("__keep").isNull(), F.col("text")).otherwise(F.col("__done.text"))
    length = F.when(F.col("__keep").isNull(), F.col("n_chars")).otherwise(F.length("__done.text"))
    changed = {"text": text, "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return done.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.without_copies(docs, Workspace(spark, "simhash"), shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and the SentencePiece ids of the text, by the model in ``TOKENIZER_DIR``."""
    vocabulary = sentencepiece_bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = sentencepiece_bpe.encoded(F.col("text"), vocabulary)
    return docs.select("doc_id", ids.alias("ids")).withColumn("n_ids", F.size("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written and read again."""
    data_dir = data_dir.rstrip("/")
    workspace = Workspace(spark, "corpus")
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for place, (_, stage) in enumerate(STAGES):
        docs = workspace.save(stage(spark, docs, data_dir), f"stage-{place}")
        workspace.drop(before)
        before = f"stage-{place}"
    return docs
