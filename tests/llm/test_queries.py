"""Tests for the built-in corpus queries on sample tables and empty tables."""

import re

import pyarrow.parquet as pq
import pytest

from foldwright.llm import queries, queries_sql
from foldwright.runtime import map_concurrently
from tests.support import assert_same_table, pairwise_auc, rows, run_sql

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.exact_dedup: """doc_id bigint, keep_id bigint, group_size bigint, kept boolean,
        text_sha256 string""",
    queries.suffix_array_dedup: """doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,
        kept_sha256 string""",
    queries.ngram_jaccard_join: "doc_id bigint, class_id bigint, n_links bigint",
    queries.toxicity: SCORES_SCHEMA,
    queries.source_mixing: """doc_id bigint, size bigint, source_size bigint, target double,
        taken bigint""",
    queries.sequence_packing: """doc_id bigint, start bigint, length bigint, ids_crc32 bigint,
        doc_tokens bigint, sequence_id bigint, offset bigint""",
    queries.quality_classifier: SCORES_SCHEMA,
    queries.license_scan: """doc_id bigint, n_words bigint, n_base bigint, first_word bigint,
        last_word bigint, base_labels string, labels string, score double""",
    queries.quality_rules: """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,
        n_removed_lines bigint, n_words_left bigint""",
    queries.line_dedup: """doc_id bigint, n_lines bigint, n_removed bigint,
        removed_lines array<int>, text string""",
}


def test_empty_input_returns_empty_result_with_expected_schema(
    spark, data_dir, tmp_path
):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(data_dir / "sf0.001" / name).empty_table(), tmp_path / name
        )

    def assert_empty_result(query):
        result_df = query(spark, str(tmp_path))
        assert result_df.dtypes == [
            tuple(column.split()) for column in EXPECTED_SCHEMAS[query].split(",")
        ]
        assert not result_df.collect()

    map_concurrently(spark, assert_empty_result, EXPECTED_SCHEMAS)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.license_scan, queries_sql.LICENSE_NAMES),
        (queries.quality_rules, queries_sql.TEXT_STATISTICS),
    ],
    ids=["exact_dedup", "license_scan", "quality_rules"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    input_dir = str(data_dir / "sf0.01")
    expected = run_sql(statement, input_dir)
    assert_same_table(
        query(spark, input_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("query", [queries.license_scan, queries.quality_rules])
def test_plans_contain_no_python_udfs_or_cross_joins(
    spark, data_dir, executed_plans, query
):
    assert len(query(spark, str(data_dir / "sf0.001")).collect()) == 200
    assert len(executed_plans) > 1
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(executed_plans)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity, "toxic"), (queries.quality_classifier, "quality")],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path, query, label
):
    input_dir = data_dir / "sf0.01"
    scores_df = query(spark, str(input_dir))
    labels_pdf = pq.read_table(input_dir / "labels.parquet").to_pandas()
    held_out_pdf = scores_df.where("held_out").toPandas().merge(labels_pdf)
    assert pairwise_auc(held_out_pdf[label], held_out_pdf.score) > 0.9
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() > 0.95

    is_held_out = labels_pdf.doc_id.isin(held_out_pdf.doc_id)
    labels_pdf.loc[is_held_out, label] = 1 - labels_pdf[label]
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(input_dir / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert rows(query(spark, str(tmp_path))) == rows(scores_df)
