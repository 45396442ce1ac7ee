"""Tests for queries on empty tables, parity with reference SQL, and intermediate data cleanup."""

import re

import duckdb
import pytest

from linemill.expected_sql import load_expected_sql
from linemill.llm import queries
from linemill.llm.quotations import build_conversations
from linemill.llm.scratch import ScratchDirectory
from linemill.llm.tables import SCHEMAS
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import table_path
from linemill.storage import glob
from tests.ahead import run_in_background
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import write_corpus

EXPECTED_SCHEMAS = {
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "page_main_texts": "page_id:bigint,url:string,text:string,n_chars:bigint",
    "near_duplicate_components": "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    "packed_token_index": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "highest_inner_products": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "nearest_vectors": "query_id:bigint,rank:int,vec_id:bigint,score:double",
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "repeated_passages": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256",
}


@pytest.fixture(scope="module")
def runs_on_empty_corpus(request, spark, tmp_path_factory):
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )

    def run_query(name):
        result = getattr(queries, name)(spark, data_dir)
        return result.schema.simpleString(), get_query_plan(result), result.collect()

    yield from run_in_background(request, run_query)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_tables_return_empty_results(runs_on_empty_corpus, name):
    schema, plan, result = runs_on_empty_corpus[name].result()
    assert schema.startswith(f"struct<{EXPECTED_SCHEMAS[name]}") and result == []
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_build_conversations_handles_empty_input(spark):
    messages_df = create_local_dataframe(
        spark, [], "message_id long, sent_at long, role string, text string"
    )
    assert build_conversations(messages_df).collect() == []


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "highest_inner_products"]
)
def test_results_match_reference_sql(spark, sample_data, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(table_path(sample_data, table)).create_view(table)
    expected = connection.sql(load_expected_sql(name)).fetchall()
    assert_same_rows(getattr(queries, name)(spark, sample_data).collect(), expected)


def test_scratch_directory_deletes_intermediate_files_and_keeps_results(spark):
    with ScratchDirectory(spark, "test") as scratch:
        intermediate_df = scratch.store(spark.range(3))
        intermediate_file = intermediate_df.inputFiles()[0]
        result = scratch.keep(intermediate_df)
        assert glob(spark, intermediate_file)
    assert not glob(spark, intermediate_file) and result.count() == 3
