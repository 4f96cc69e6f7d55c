"""Five-stage pipeline that turns raw documents into a sharded training mix. Each stage reads a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.decontamination import drop_contaminated
from sunledger.llm.jaccard_join import drop_near_duplicates
from sunledger.llm.mixing import mix_sources
from sunledger.llm.quality import drop_outliers
from sunledger.llm.queries import MIX, N_SHARDS, read_table
from sunledger.llm.sharding import with_shards
from sunledger.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts, and outliers within each language and source."""
    return drop_outliers(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to approximate its target word count."""
    return mix_sources(docs, **MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, shard and slot to every row. Copies of a document share a shard but get distinct slots."""
    return with_shards(docs, n_shards=N_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Every stage accepts empty input and nulls in any column, and passes extra columns through unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
