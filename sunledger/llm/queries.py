"""Queries that apply each corpus operator to a full warehouse table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm import decontamination, mixing, quality, secret_scan, sharding, warc
from sunledger.llm.host_reputation import OUTPUT_COLUMNS as URL_COLUMNS
from sunledger.llm.host_reputation import UrlRule, with_url_verdict
from sunledger.llm.jaccard_join import jaccard_join
from sunledger.llm.katz import train_katz
from sunledger.llm.katz_scoring import score_texts
from sunledger.llm.words import word_count
from sunledger.workspace import materialize, new_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
MIX = {"weights": (5, 2, 1), "scale": 1.5, "max_rate": 2}
N_SHARDS = 16
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 10 = 0, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name. ``SCHEMAS`` lists the expected columns, but is not enforced."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Labels are matched on ``doc_id = page_id``. A page is bad if it is labelled low quality or toxic.
    """
    labels = read_table(spark, data_dir, "labels")
    page_labels = labels.selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS bad"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdict(pages, page_labels, URL_RULES).select(
        "page_id", *URL_COLUMNS
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus minus a 10% holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = train_katz(docs.where(f"NOT {IS_HELD_OUT}"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.settings.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, read them back and return the payload metadata."""
    folder = new_scratch_folder(spark, "warc")
    files = warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_warc(spark, folder, files).selectExpr(
        *("page_id", "record_id", "record_type", "refers_to_record", "status"),
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    resolved = warc.resolve_revisits(
        materialize(records), ["payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at Jaccard 0.8 over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by bytes, co-locating identical texts."""
    doc_metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"{sharding.TEXT_SIZE} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "xxhash64(coalesce(text, '')) AS text_hash",
    )
    sharded = sharding.with_shards(
        materialize(doc_metadata), n_shards=N_SHARDS, group="text_hash", size="size"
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


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts by kind and a digest of full pattern matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evidence = materialize(secret_scan.with_evidence(docs).drop("text"))
    count_exprs = [
        f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in secret_scan.KINDS
    ]
    pattern_spans = format_spans("filter(secrets, s -> s.kind != 'random')")
    return secret_scan.with_secrets(evidence, whole_matches=True).selectExpr(
        "doc_id",
        *count_exprs[:-1],
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_exprs[-1],
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and its group's outlier check."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    verdicts = quality.with_quality_verdict(
        materialize(quality.with_statistics(docs).drop("text"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mixing.with_copies(doc_sizes, **MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
