"""Test the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sunledger.llm import queries
from sunledger.llm.queries_sql import BENCHMARK_OVERLAP
from sunledger.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from sunledger.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    assert_conflicting_columns_preserved,
    make_df,
    random_text,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.sql_support import assert_same_rows

EXPECTED_SCHEMAS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.katz_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.warc_round_trip: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    queries.balanced_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
}

RNG = random.Random(20)
BENCHMARK_ITEM = random_text(RNG, 40)
CLEAN_TEXTS = [random_text(RNG, RNG.randrange(100, 400)) for _ in range(240)]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1] + " One more line.",
    CLEAN_TEXTS[2].replace(" ", "  "),
]
CONTAMINATED_TEXTS = [f"{random_text(RNG, 100)} {BENCHMARK_ITEM}"]
# The password is fake test data.
LOW_QUALITY_TEXTS = [
    *EDGE_CASE_TEXTS,
    "password = hunter22",
    random_text(RNG, 200).replace(" ", "### "),
    "again and again " * 50,
]
TEXTS = CLEAN_TEXTS + DUPLICATE_TEXTS + CONTAMINATED_TEXTS + LOW_QUALITY_TEXTS
EDGE_CASE_TABLES = {
    "documents": [
        (i, text, "en" if i % 9 else None, ("a", "b", None)[i % 3], None)
        for i, text in enumerate(TEXTS)
    ],
    "pages": [
        (i, f"http://h{i % 7}.example.org/" if i else None, text)
        for i, text in enumerate(TEXTS)
    ],
    "benchmark": [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (2, "ONE more"),
        (None, "hunter22"),
        (3, None),
    ],
    "labels": [(0, None, None), (1, 0, None), (2, 1, 0)],
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    data_dirs = {"small": f"{os.environ['TEST_DATA_DIR']}/sf0.001"}
    for kind, tables in {"odd": EDGE_CASE_TABLES, "empty": {}}.items():
        data_dirs[kind] = str(tmp_path_factory.mktemp(kind))
        for name, schema in queries.SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                f"{data_dirs[kind]}/{name}.parquet",
            )
    return data_dirs


@pytest.fixture(scope="module")
def results(spark, folders) -> dict:
    """Return each query's schema and rows. Queries run concurrently because each mostly waits on Spark."""

    def run_query(case: tuple) -> tuple[str, list]:
        result_df = case[0](spark, folders[case[1]])
        return result_df.schema.simpleString(), sorted(result_df.collect())

    cases = [
        (query, kind) for query in EXPECTED_SCHEMAS for kind in ("odd", "empty")
    ] + [(corpus_pipeline.run, "empty")]
    with ThreadPoolExecutor(6) as pool:
        return dict(zip(cases, pool.map(run_query, cases)))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_returns_one_row_per_input_with_expected_schema(results, query):
    for kind, n_rows in (("odd", len(TEXTS)), ("empty", 0)):
        schema, rows = results[query, kind]
        assert schema.startswith(f"struct<{EXPECTED_SCHEMAS[query]}") and [
            row[0] for row in rows
        ] == list(range(n_rows))


def test_empty_input_returns_empty_output(spark, results):
    assert results[corpus_pipeline.run, "empty"][1] == []
    assert link_tool_calls(
        make_df(spark, MESSAGES_SCHEMA, []),
        make_df(spark, "name string, parameters string", []),
    ).isEmpty()


@pytest.mark.parametrize("kind", ["small", "odd"])
def test_benchmark_overlap_matches_reference_sql(spark, folders, kind):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{folders[kind]}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(BENCHMARK_OVERLAP))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_overlap(spark, folders[kind]).toArrow(), expected
    )


def test_derived_columns_match_reference_values(results):
    def get_column(query, name: str) -> list:
        return [row[name] for row in results[query, "odd"][1]]

    payloads = [(text or "").encode() for text in TEXTS]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(TEXTS))
    ]
    n_train_tokens = sum(
        len(split_words(text)) + 1
        for text, is_held_out in zip(TEXTS, held_out)
        if not is_held_out
    )
    assert get_column(queries.katz_scores, "held_out") == held_out
    assert set(get_column(queries.katz_scores, "train_tokens")) == {n_train_tokens}
    assert get_column(queries.warc_round_trip, "payload_digest") == [
        hashlib.sha256(p).hexdigest() for p in payloads
    ]
    assert get_column(queries.balanced_shards, "text_crc32") == list(
        map(zlib.crc32, payloads)
    )
    assert get_column(queries.source_mix, "size") == [
        len(split_words(text)) for text in TEXTS
    ]
    secret_row = results[queries.secret_spans, "odd"][1][
        TEXTS.index("password = hunter22")
    ]
    assert secret_row[1:6] == (
        1,
        0,
        0,
        hashlib.sha256(b"assign:0:19").hexdigest(),
        "assign:0:19",
    )


def test_assignment_spans_start_at_keyword(spark, tmp_path):
    # The credentials are fake test data.
    expected = {
        '\U0001f600 my.API_Key\' :  "abc.ef"': (1, 0, 0, "assign:5:24"),
        "passwd=12345 apikey=123456": (1, 0, 0, "assign:13:26"),
        "token="
        + "f" * 24
        + " token=AKIA"
        + "B" * 16: (2, 1, 1, "assign:0:30,hex:6:30,assign:31:57,access:37:57"),
        "0" * 24 + "apikey=123456": (1, 0, 1, "hex:0:25,assign:24:37"),
        None: (0, 0, 0, ""),
    }
    make_documents_df(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:6] for row in actual] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]


def test_each_pipeline_stage_produces_expected_output(spark, folders):
    input_df = with_conflicting_columns(
        queries.read_table(spark, folders["odd"], "documents"),
        "kept",
        "doc",
        "n_words",
        "copies",
    )
    docs_df, ids_by_stage = input_df, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folders["odd"]))
        ids_by_stage[name] = sorted(
            row.doc_id
            for row in assert_conflicting_columns_preserved(docs_df, input_df)
        )
    clean_ids = list(range(len(CLEAN_TEXTS)))
    assert ids_by_stage["quality"] == list(
        range(len(CLEAN_TEXTS + DUPLICATE_TEXTS + CONTAMINATED_TEXTS))
    )
    assert ids_by_stage["near_duplicates"] == [
        *clean_ids,
        TEXTS.index(CONTAMINATED_TEXTS[0]),
    ]
    assert ids_by_stage["decontamination"] == clean_ids

    def count_words_by_source(doc_ids: list[int]) -> list[int]:
        return [
            sum(
                len(split_words(TEXTS[doc_id]))
                for doc_id in doc_ids
                if doc_id % 3 == source
            )
            for source in range(3)
        ]

    words_before = count_words_by_source(clean_ids)
    words_after = count_words_by_source(ids_by_stage["mixing"])
    remaining_budget = 1.5 * sum(words_before) - 2 * words_before[0]
    assert words_after == pytest.approx(
        [2 * words_before[0], remaining_budget * 2 / 3, remaining_budget / 3], rel=0.01
    )

    sharded_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, folders["odd"]
    ).collect()
    assert sorted(row.doc_id for row in sharded_rows) == ids_by_stage["mixing"]
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        set(ids_by_stage["mixing"])
    )
    rows_per_shard = Counter(row.shard for row in sharded_rows)
    slots = sorted((row.shard, row.slot) for row in sharded_rows)
    assert slots == [
        (shard, slot) for shard in range(16) for slot in range(rows_per_shard[shard])
    ]
