"""Test queries and stages on edge-case and empty tables, and pipeline filtering end to end."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import explode

import corpus_pipeline
from foldwise.llm import queries, simhash
from foldwise.sources.folders import materialize
from foldwise.sources.tables import read_table, create_small_df, write_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import rows_of

ROWS = EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS
NON_NULL_ID_COUNT = sum(row[0] is not None for row in ROWS)

# Expected row count per query for `ROWS`; None where it depends on sampling or tokenization.
EXPECTED_ROW_COUNTS = {
    queries.near_duplicate_groups: NON_NULL_ID_COUNT,
    queries.quality_scores: len(ROWS),
    queries.removed_repeats: NON_NULL_ID_COUNT,
    queries.mixed_corpus: None,
    queries.token_shard_index: None,
    queries.personal_data_spans: NON_NULL_ID_COUNT,
    queries.toxicity_grades: len(ROWS),
    queries.benchmark_contamination: NON_NULL_ID_COUNT,
    queries.predicted_languages: len(ROWS),
    corpus_pipeline.run: None,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    labels = [(5, 1, 0), (2, 1, 0), (6, 0, 1)]
    labels += [(5, 0, None), (-5, None, 0), (None, 1, 1), (99, 1, 0)]
    items = [(1, generate_text(3, 40)), (None, generate_text(3, 40)), (2, None)]
    tables = {
        "documents": create_edge_case_documents_df(spark, ROWS),
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(spark, items, "item_id long, text string"),
    }
    variants = {
        "odd": tables,
        "empty": {name: table.limit(0) for name, table in tables.items()},
        "no documents": {**tables, "documents": tables["documents"].limit(0)},
    }
    variant_dirs = {name: str(tmp_path_factory.mktemp("corpus")) for name in variants}
    for name, variant in variants.items():
        write_tables(
            spark,
            variant_dirs[name],
            {key: table.coalesce(2) for key, table in variant.items()},
        )
    return variant_dirs


@pytest.mark.parametrize("variant", ["odd", "empty", "no documents"])
def test_queries_handle_edge_case_and_empty_tables(spark, folders, variant):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, folders[variant]).toArrow(), EXPECTED_ROW_COUNTS
        )
    for (query, expected), result in zip(EXPECTED_ROW_COUNTS.items(), results):
        if variant != "odd":
            assert len(result) == 0, query.__name__
        elif expected:
            assert len(result) == expected, query.__name__
            assert not any(
                column.null_count for column in result.columns[1:]
            ), query.__name__
        else:
            assert len(result) > 0, query.__name__


@pytest.mark.parametrize("side_tables", ["odd", "empty"])
@pytest.mark.parametrize("name", ["toxicity", "decontamination", "mixing"])
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, folders, name, side_tables
):
    docs = read_table(spark, folders["odd"], "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folders[side_tables])
    assert result.dtypes == docs.dtypes
    assert set() < set(rows_of(result)) <= set(rows_of(docs))


def test_each_stage_filters_expected_documents(spark, sample, data_dir):
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    all_ids, non_toxic_ids, deduplicated_ids, clean_ids, mixed_ids = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    toxic_ids = set(sample.run(queries.toxicity_grades).query("toxic").doc_id)
    contaminated_ids = set(
        sample.run(queries.benchmark_contamination).query("contaminated").doc_id
    )
    canonical_ids = {
        row.component_id
        for row in simhash.find_near_duplicate_groups(stage_dfs[1]).collect()
    }
    assert all_ids > non_toxic_ids > deduplicated_ids > clean_ids > mixed_ids
    assert (non_toxic_ids, deduplicated_ids, clean_ids) == (
        all_ids - toxic_ids,
        canonical_ids,
        deduplicated_ids - contaminated_ids,
    )

    shard_index = corpus_pipeline.run(spark, data_dir)
    assert {
        row[0] for row in shard_index.select(explode("doc_ids")).collect()
    } == mixed_ids
