import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foldwright.sources.storage import Location
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    make_random_text,
    replace_random_words,
    split_words,
)
from tests.support import rows

FOOTER = "A made-up footer that stands on every page"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [(i, make_random_text(i, 100), "abc"[i % 3]) for i in range(60)]
    docs_to_drop = [
        (100, "too short", "a"),
        (101, "again and " * 40, "a"),
        (102, make_random_text(1, 100).replace(" ", "  "), "a"),
        (103, replace_random_words(make_random_text(2, 100), 1, 0), "a"),
    ]
    docs_with_footer = [
        (doc_id, f"{text}\n{FOOTER}", source) for doc_id, text, source in clean_docs
    ]
    stage_df = corpus_df = make_corpus(
        spark, docs_with_footer + docs_to_drop + make_edge_case_documents()
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_df = Location(spark, str(tmp_path / name)).store(
            stage(spark, stage_df, str(tmp_path))
        )
        outputs.append(stage_df)
    assert all(df.dtypes == corpus_df.dtypes for df in outputs[:-1])

    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        {doc_id for (doc_id,) in rows(df, "doc_id")} for df in outputs
    )
    assert filtered_ids & {100, 101, 102, 103} == {102, 103}
    assert filtered_ids - exact_dedup_ids == {
        102,
        2**63 - 1,
    } and exact_dedup_ids - near_dedup_ids == {103, 1007}
    assert (
        rows(outputs[2].filter("doc_id BETWEEN 0 AND 99"), "doc_id", "text", "source")
        == clean_docs
    )
    words_before_mix, words_after_mix = (
        sum(len(split_words(text)) for (text,) in rows(df, "text"))
        for df in outputs[2:4]
    )
    assert words_after_mix == pytest.approx(words_before_mix, rel=0.01) and outputs[
        3
    ].count() > 2 * len(near_dedup_ids)
    assert packed_ids == mixed_ids <= near_dedup_ids
    assert outputs[4].filter("start = 0").count() == outputs[3].count()


@pytest.mark.parametrize("row_count", [200, 0])
def test_end_to_end_run_produces_packed_sequences(spark, data_dir, tmp_path, row_count):
    sample = pq.read_table(data_dir / "sf0.001/documents.parquet")
    pq.write_table(sample.slice(0, row_count), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    lengths = [
        length for _, length in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert bool(lengths) == bool(row_count)
    assert max(lengths, default=0) <= 2048 and sum(lengths) >= 0.97 * 2048 * len(
        lengths
    )
