"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the output of the previous stage and the corpus directory, which holds its auxiliary tables.
All stages treat null text as empty, accept nulls in any other column, pass extra columns through, and
return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from factloom.llm.corpus import read_corpus
from factloom.llm.decontamination import drop_contaminated
from factloom.llm.frames import pack_rows, unpack_rows
from factloom.llm.jobs import (
    DECISION_THRESHOLD,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    train_quality_model,
    line_bytes,
    word_count,
)
from factloom.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows
from factloom.llm.near_duplicates import drop_near_duplicates
from factloom.llm.quality import document_statistics
from factloom.llm.sharding import assign_shards
from factloom.scratch import materialize, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects. Duplicates are treated alike; without labels, all rows are kept."""
    statistics = document_statistics("text")
    model = train_quality_model(
        docs.select("doc_id", statistics.alias("statistics")),
        read_corpus(spark, sf_dir, "labels"),
    )
    return docs.filter(model.score(statistics) >= DECISION_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id from each cluster of repeated rows, exact duplicates and near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source's share of words matches its weight.

    Copies of a document keep its id, and duplicate input rows get the same number of copies.
    """
    packed_df = pack_rows(docs, source=col("source"))
    identity_columns = ["row.doc_id", xxhash64("row.text")]
    plan = plan_mix(
        packed_df,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count("row.text"),
        identity_columns,
    )
    return unpack_rows(repeat_rows(plan))


def shard_by_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Copies of a document go to the same shard."""
    return assign_shards(
        docs, NUM_SHARDS, line_bytes("text"), col("text"), col("doc_id")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard_by_bytes),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a corpus, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
