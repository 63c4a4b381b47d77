"""The corpus operators applied to whole tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm import (
    decontaminate,
    embedding_dedup,
    language_model,
    line_dedup,
    personal_data,
    quality,
    repeated_passages,
    sentencepiece_bpe,
    sharding,
    simhash,
    url_filter,
)
from trellis.llm.texts import id_fold
from trellis.llm.workspace import Workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score per document, learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.learn(docs, labels, Workspace(spark, "quality"))
    scored = docs.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality.score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, lines dropped because others share them, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    done = marked.select("doc_id", line_dedup.cleaned(F.col("text"), F.col("keep")).alias("done"))
    return done.select("doc_id", "done.n_lines", "done.n_dropped", F.sha2("done.text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_copies(_table(spark, data_dir, "documents"), Workspace(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it stands there."""
    return decontaminate.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, and the text that those ids decode to.

    The model defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = sentencepiece_bpe.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece_bpe.pieces(_table(spark, data_dir, "documents"), vocabulary)


def byte_even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    found = sharding.sharded(_table(spark, data_dir, "documents"), Workspace(spark, "shards"), 40)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"
    )


#: Which sites and languages a crawl keeps.
PAGE_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL; pages that no rule fits are allowed."""
    url = F.col("url")
    pages = _table(spark, data_dir, "pages").select("page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"))
    judged = pages.withColumn("judged", url_filter.matched_rule(F.col("host"), F.col("path"), PAGE_RULES))
    return judged.select("page_id", "host", "path", "judged.rule", F.coalesce("judged.verdict", F.lit("allow")).alias("verdict"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram-model score of every document, learned from six sevenths of them."""
    return language_model.scores(_table(spark, data_dir, "documents"), Workspace(spark, "language-model"), order=3)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, bytes removed because a smaller document holds them, and a digest of the rest."""
    found = repeated_passages.without_repeats(_table(spark, data_dir, "documents"), Workspace(spark, "passages"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-copy group of every embedding."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"), Workspace(spark, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what strict rules find, and all spans."""
    found = personal_data.personal_spans(_table(spark, data_dir, "documents"), Workspace(spark, "personal-data"))
    strict = found.withColumn("strict", F.filter("spans", lambda span: span["base"]))
    counts = [F.size(F.array_remove(F.col("strict.kind"), i)) for i in range(len(personal_data.KINDS))]
    counts = [(F.size("strict") - others).cast("long").alias(f"n_{kind.name}") for kind, others in zip(personal_data.KINDS, counts, strict=True)]
    return strict.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("strict")), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))
