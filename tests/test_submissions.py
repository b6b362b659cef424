from dataclasses import replace
from pathlib import Path

import pytest

from foldwright.errors import InvalidDataError
from foldwright.plans.submissions import SubmissionSpec, submit_best, submit_file
from foldwright.runtime import create_dataframe
from foldwright.sources.inputs import ColumnRoles
from foldwright.sources.schemas import ledger_schema
from tests.support import snapshot_files, rows, table

PREDICTIONS = {" a": 0.1 + 0.2, 'b,"c"': 1e-300, "NA": 1.0}


@pytest.fixture(scope="module")
def form(spark):
    ids_df = table(spark, "id string", [(key,) for key in PREDICTIONS])
    return SubmissionSpec(
        ids_df, ids_df, ColumnRoles("row key", "p.1", ("p.1", "row key"))
    )


def files(spark, file_name, predictions=PREDICTIONS):
    records = [(file_name, *pair) for pair in predictions.items()]
    return table(spark, "file_name string, id string, prediction double", records)


def ledger(spark, **scores):
    entries = [
        {
            "experiment_id": name,
            "entry_no": entry_no,
            "status": "COMPLETE",
            "full_oof_auc": score,
        }
        for entry_no, (name, score) in enumerate(scores.items())
    ]
    return create_dataframe(spark, entries, ledger_schema())


def test_submission_has_template_columns_and_exact_values(spark, workspace, form):
    metadata = submit_best(
        workspace, files(spark, "b_test.csv"), form, ledger(spark, a=0.7, b=0.8)
    )
    output_path = workspace / "submissions/submission_b.csv"
    assert {key: value for value, key in rows(form.read(output_path))} == PREDICTIONS
    part_files = Path(output_path.uri).glob("*.csv")
    assert {part.read_text().splitlines()[0] for part in part_files} == {"p.1,row key"}
    assert (
        workspace / "submissions/submission_b_metadata.json"
    ).read_json() == metadata
    assert (metadata["oof_auc"], metadata["prediction_summary"]["rows"]) == (0.8, 3)


def test_resubmission_uses_new_file_name_in_same_directory(
    spark, workspace, form, tmp_path
):
    file_name = "../../up.csv"
    first = submit_file(
        workspace, files(spark, file_name), file_name, form, ledger(spark)
    )
    first_snapshot = snapshot_files(tmp_path)
    second = submit_file(
        workspace, files(spark, file_name), file_name, form, ledger(spark)
    )
    assert first["submission_file"] != second["submission_file"]
    assert first_snapshot.items() < snapshot_files(tmp_path).items()
    submissions_dir = Path((workspace / "submissions").uri)
    assert all(
        path.is_relative_to(submissions_dir) for path in snapshot_files(tmp_path)
    )


@pytest.mark.parametrize(
    ("scores", "predictions", "complaint"),
    [
        ({}, PREDICTIONS, "no completed run"),
        ({"a": 0.9, "b": 0.8}, PREDICTIONS, "no rows in a_test.csv"),
        ({"b": 0.8}, PREDICTIONS | {"NA": 1.01}, "out_of_range_rows=1"),
        ({"b": 0.8}, PREDICTIONS | {"other": 0.5}, "unknown_rows=1"),
    ],
)
def test_invalid_submission_writes_no_files(
    spark, workspace, form, scores, predictions, complaint
):
    predictions_df = files(spark, "b_test.csv", predictions)
    with pytest.raises(InvalidDataError, match=complaint):
        submit_best(workspace, predictions_df, form, ledger(spark, **scores))
    assert not snapshot_files(workspace.folder)


def test_rejects_submission_on_template_id_mismatch(spark, workspace, form):
    mismatched_spec = replace(form, template=form.template.filter("id != 'NA'"))
    with pytest.raises(InvalidDataError, match="template"):
        submit_best(
            workspace, files(spark, "b_test.csv"), mismatched_spec, ledger(spark, b=0.8)
        )
