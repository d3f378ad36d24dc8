"""Batch jobs that run each corpus operator over a full table with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    xxhash64,
)

from factloom.llm.corpus import Holdout, read_corpus
from factloom.llm.decontamination import find_leaks
from factloom.llm.fingerprints import OnePermutationMinHash
from factloom.llm.frames import sanitize_text
from factloom.llm.language import fit_language_model
from factloom.llm.mixing import assign_cyclic_weights, plan_mix
from factloom.llm.near_duplicates import near_duplicate_classes
from factloom.llm.quality import QualityModel, document_statistics, fit_quality_model
from factloom.llm.sharding import assign_shards
from factloom.llm.token_counts import count_tokens
from factloom.llm.toxicity import fit_toxicity_model
from factloom.llm.warc import (
    build_capture_index,
    build_page_records,
    read_warc,
    write_warc,
)
from factloom.operators.skew import join_lookup
from factloom.scratch import materialize, new_scratch_path

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
DECISION_THRESHOLD = 0.5

QUALITY_HOLDOUT = Holdout(fold=1, num_folds=3)
LANGUAGE_HOLDOUT = Holdout(fold=2, num_folds=4)
TOXICITY_HOLDOUT = Holdout(fold=0, num_folds=5)


def word_count(text: str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def line_bytes(text: str) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator byte."""
    return octet_length(sanitize_text(text)).cast("long") + 1


def train_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the ``statistics`` of labelled documents, excluding the holdout set."""
    return fit_quality_model(
        statistics.join(labels.filter(~QUALITY_HOLDOUT.contains()), "doc_id"),
        label="quality",
    )


def _predict_holdout(docs: DataFrame, holdout: Holdout, score: Column) -> DataFrame:
    scored = docs.select(
        "doc_id", holdout.contains().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a context length of ``limit`` tokens.

    The vocabulary defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    counts = count_tokens(read_corpus(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and return the capture index.

    The index is built entirely by reading the files back, so it also serves as a completeness check.
    """
    path = output_dir or new_scratch_path(spark, "archives")
    write_warc(
        build_page_records(read_corpus(spark, data_dir, "pages"), datetime.now(UTC)),
        path,
    )
    return build_capture_index(read_warc(spark, path)).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Build a manifest of shards balanced by byte size, keeping identical texts together.

    ``law`` is the balancing metric, and ``text_crc32`` is a checksum for verifying the text in each slot.
    """
    docs = read_corpus(spark, data_dir, "documents")
    entries = docs.select(
        "doc_id",
        line_bytes("text"),
        crc32(sanitize_text("text")),
        sha2(sanitize_text("text"), 256),
    )
    manifest = materialize(
        entries.toDF("doc_id", "size", "text_crc32", "group"), "manifest"
    )
    sharded = assign_shards(
        manifest, num_shards, col("size"), col("group"), col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the same size as the corpus, with source weights cycling through 5, 2, 1.

    ``taken`` is the number of words each document contributes. No document is used more than three times.
    """
    docs = read_corpus(spark, data_dir, "documents")
    doc_stats = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        xxhash64("text").alias("text_hash"),
    )
    word_counts = materialize(doc_stats, "word-counts")
    plan = plan_mix(
        word_counts,
        assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        col("size"),
        ["doc_id", "text_hash"],
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint per document for estimating pairwise similarity."""
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select(
        "doc_id", OnePermutationMinHash().fingerprint("text").alias("fingerprint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the non-holdout labels and predict the probability that each document is high quality."""
    docs = read_corpus(spark, data_dir, "documents")
    statistics = materialize(
        docs.select("doc_id", document_statistics("text").alias("statistics")),
        "statistics",
    )
    model = train_quality_model(statistics, read_corpus(spark, data_dir, "labels"))
    return _predict_holdout(statistics, QUALITY_HOLDOUT, model.score("statistics"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matching spans and the first match."""
    docs = read_corpus(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus(spark, data_dir, "benchmark")).distinct()
    first_span = F.min(struct("start", "end", "item_id", "edits"))
    leaks_per_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("spans"), first_span.alias("first")
    )
    return join_lookup(
        docs.select("doc_id"), leaks_per_doc, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "spans IS NOT NULL AS contaminated",
        "zeroifnull(spans) AS n_spans",
        "first.item_id",
        "first.start AS span_start",
        "first.end AS span_end",
        "first.edits",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the non-holdout documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~LANGUAGE_HOLDOUT.contains()))
    predictions = docs.select(
        "doc_id",
        LANGUAGE_HOLDOUT.contains().alias("held_out"),
        model.predict("text").alias("guess"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, returning each document's cluster ID, cluster size and ``keep`` flag."""
    clusters = near_duplicate_classes(read_corpus(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "class_size", "is_first AS keep")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the non-holdout labels and predict the probability that each document is toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs,
        read_corpus(spark, data_dir, "labels").filter(~TOXICITY_HOLDOUT.contains()),
    )
    return _predict_holdout(docs, TOXICITY_HOLDOUT, model.score("text"))
