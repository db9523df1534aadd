"""Tests for the named queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barloom.llm import queries
from barloom.llm.statements import load_statement
from barloom.llm.tables import load_table
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.scratch import materialize
from tests.comparison import assert_matches_sql, create_database, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name", ["archive_round_trip", "near_duplicates", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), load_statement(name), data_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_round_trip,
        queries.benchmark_leaks,
        queries.url_verdicts,
        queries.page_texts,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, tokenizer_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_chat_digests_are_empty_for_empty_input(spark):
    assert (
        collect_sorted_rows(
            queries.compute_chat_digests(
                create_small_dataframe(spark, [], "conv_id int, record string")
            )
        )
        == []
    )


def test_each_stage_filters_expected_rows_and_preserves_columns(
    spark, data_dir, tokenizer_dir
):
    def query_doc_ids(sql):
        return {doc_id for (doc_id,) in create_database(data_dir).sql(sql).fetchall()}

    source_df = load_table(spark, data_dir, "documents")
    invalid_df = create_small_dataframe(
        spark, [(None, "no id"), (-1, None), (-2, "")], "doc_id bigint, text string"
    )
    docs = source_df.union(source_df.limit(20)).unionByName(
        invalid_df, allowMissingColumns=True
    )
    docs = with_conflicting_columns(
        docs, "keep", "component_id", "row", "item_id", "token_ids"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    filtered, deduplicated, decontaminated, encoded = map(set, ids_by_stage)

    junk_ids, good_ids = (
        query_doc_ids(f"SELECT doc_id FROM labels WHERE quality = {label}")
        for label in (0, 1)
    )
    assert len(filtered & junk_ids) <= 0.1 * len(junk_ids) and len(
        filtered & good_ids
    ) >= 0.99 * len(good_ids)
    assert filtered.isdisjoint({None, -1, -2})
    assert len(ids_by_stage[1]) == len(deduplicated) > 0.8 * len(filtered)
    assert deduplicated < filtered & query_doc_ids(
        "SELECT min(doc_id) FROM documents GROUP BY text"
    )
    leaked_ids = query_doc_ids(
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert (
        deduplicated & leaked_ids
        and encoded == decontaminated == deduplicated - leaked_ids
    )
