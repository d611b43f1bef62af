"""Tests for the queries and the corpus pipeline, using sample tables and synthetic edge-case tables."""

import html
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col

import corpus_pipeline
from tallyline.llm import queries
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import read_table
from tallyline.statements import get_query_sql
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    near_duplicates_by_all_pairs,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    rows,
    run_sql,
)
from tests.test_resilience import simulate_executor_data_loss

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
NATIVE_QUERIES = [queries.mixed_sources, queries.exact_copies, queries.shard_manifest]
MODEL_QUERIES = [
    queries.toxicity_scores,
    queries.language_predictions,
    queries.quality_scores,
]
OTHER_QUERIES = [
    queries.benchmark_contamination,
    queries.near_copies,
    queries.page_texts,
    corpus_pipeline.run,
]

RNG = random.Random(8)
EDGE_CASE_TABLES = {
    "documents": [
        (n, random_text(RNG, 40) if n % 4 else "JUNK!! " * 30, "ab"[n % 2], "st"[n % 2])
        for n in range(60)
    ]
    + [
        (None, None, None, None),
        (60, "", "a", "s"),
        (None, "No id.", "a", None),
        (62, "a leaked answer", None, "s"),
    ]
    + [(61, random_text(RNG, 20_000), "b", "t")] * 2,
    "benchmark": [
        (1, "Leaked answer"),
        (1, "Leaked answer"),
        (None, "no id"),
        (2, None),
        (3, ""),
    ],
    "labels": [(n, int(n % 4 > 0), n % 2) for n in range(61)]
    + [(None, 1, 1), (5, None, None), (6, 1, 0)],
}


def write_tables(data_dir, tables) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)


@pytest.mark.parametrize("query", [*NATIVE_QUERIES, *MODEL_QUERIES, *OTHER_QUERIES])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    result = query(spark, write_tables(tmp_path, {}))
    assert query not in NATIVE_QUERIES or not re.search(
        "Python|Pandas|Arrow", get_executed_plan(result)
    )
    assert result.collect() == []


def test_near_duplicates_match_all_pairs_reference(spark, sample):
    expected = near_duplicates_by_all_pairs(
        rows(read_table(spark, sample, "documents")), 2
    )
    assert_same_rows(queries.near_copies(spark, sample), expected)


@pytest.mark.parametrize("query", [*NATIVE_QUERIES, queries.near_copies])
def test_results_are_unchanged_by_executor_data_loss_between_steps(
    spark, odd, monkeypatch, query
):
    expected = rows(query(spark, odd))
    original_write = DataFrameWriter.parquet

    def write_then_simulate_data_loss(*args):
        original_write(*args)
        simulate_executor_data_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_data_loss)
    assert_same_rows(query(spark, odd), expected)


def test_shard_manifest_covers_every_row(spark, odd):
    manifest = queries.shard_manifest(spark, odd)
    encoded_docs = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_TABLES["documents"]
    ]
    expected_entries = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]
    assert_same_rows(manifest.drop("shard", "slot"), expected_entries)
    assert_same_rows(
        manifest.select("shard", "slot"),
        [(n % 24, n // 24) for n in range(len(encoded_docs))],
    )


def test_page_texts_extracts_article_content(spark, sample):
    expected = []
    for page_id, url, page in rows(read_table(spark, sample, "pages")):
        article = page[page.index("<article>") : page.index("</article>")]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample), expected)


@pytest.mark.parametrize(
    "query, label, least",
    [(MODEL_QUERIES[0], "toxic", 0.88), (MODEL_QUERIES[2], "quality", 0.98)],
)
def test_per_class_recall_on_held_out_documents(spark, query, label, least):
    data_dir = data_folder("sf0.1")
    predictions = (
        query(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = dict(
        rows(
            predictions.groupBy(label).agg(
                avg((col("predicted") == col(label)).cast("int"))
            )
        )
    )
    assert recalls[0] >= 0.98 and recalls[1] >= least


def test_language_accuracy_on_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    predictions = (
        queries.language_predictions(spark, sample)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        >= 0.98
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_scores_edge_case_rows_without_held_out_label_leakage(
    spark, odd, tmp_path, query
):
    scores = query(spark, odd).collect()
    assert len(scores) == len(EDGE_CASE_TABLES["documents"]) and all(
        0 <= row.score <= 1 for row in scores
    )
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    modified_tables = {
        "documents": [
            (n, text, "c" if n in held_out_ids else lang, "u")
            for n, text, lang, _ in EDGE_CASE_TABLES["documents"]
        ],
        "labels": [
            (row[0], 0, 1) if row[0] in held_out_ids else row
            for row in EDGE_CASE_TABLES["labels"]
        ],
    }
    assert_same_rows(query(spark, write_tables(tmp_path, modified_tables)), scores)


def test_each_stage_processes_previous_stage_output(spark, sample):
    tables = [read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample)))
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.collect()) for df in tables
    )

    labels = rows(read_table(spark, sample, "labels"))
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality, _ in labels
    ) >= 0.98 * len(labels)
    assert deduplicated == Counter(
        row[0] for row in near_duplicates_by_all_pairs(rows(tables[1]), 5) if row[-1]
    )
    contamination = run_sql(
        get_query_sql(queries.benchmark_contamination), sample
    ).to_pylist()
    assert (
        decontaminated
        == deduplicated
        - Counter(row["doc_id"] for row in contamination if row["contaminated"])
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    assert_same_rows(
        tables[-1].select("shard", "slot"),
        [(n % 24, n // 24) for n in range(mixed.total())],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_preserves_edge_case_values_and_conflicting_columns(
    spark, odd, name, stage
):
    docs = with_conflicting_columns(read_table(spark, odd, "documents"))
    result = stage(spark, docs, odd)
    assert name == "sharding" or result.dtypes == docs.dtypes
    before, after = (
        Counter(map(repr, df.drop("shard", "slot").collect())) for df in (docs, result)
    )
    assert after and set(after) <= set(before)
    expected_removals = {"near_dedup": 15, "decontamination": 2, "sharding": 0}
    assert (
        name not in expected_removals
        or before.total() - after.total() == expected_removals[name]
    )


def test_cli_partitions_output_by_shard_and_refuses_to_overwrite(spark, odd, tmp_path):
    corpus_pipeline.main([odd, f"{tmp_path}/corpus"])
    assert len(list(tmp_path.glob("corpus/shard=*"))) == 24
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([odd, f"{tmp_path}/corpus"])
