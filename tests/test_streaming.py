"""Test that streaming results are unaffected by batch boundaries, restarts and replays."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldwright.models.prior import PriorModel
from foldwright.queries import streams_sql
from foldwright.sources.tables import Tables
from foldwright.streaming.drift import DriftMonitor
from foldwright.streaming.keyed_table import KeyedTable
from foldwright.streaming.monitors import AucMonitor, IntakeMonitor, LedgerMonitor
from foldwright.streaming.scoring import Scorer
from tests.awkward_tables import make_edge_case_tables, write_table
from tests.support import assert_same_table, rows, run_sql, table

# Source table -> (monitor class, required static tables, SQL for the expected result).
MONITORS = {
    "ledger_arrivals": (LedgerMonitor, [], streams_sql.STREAM_LEDGER_LATEST),
    "test_rows": (DriftMonitor, ["train"], streams_sql.STREAM_TEST_DRIFT),
    "test_predictions": (
        IntakeMonitor,
        ["template"],
        streams_sql.STREAM_PREDICTION_INTAKE,
    ),
    "oof_predictions": (AucMonitor, [], streams_sql.STREAM_OOF_AUC),
}


def run_stream_with_crash(spark, input_dir, name, make_job, method_name):
    """Stream shuffled rows in two batches; crash after writing the second, then restart."""
    records = make_edge_case_tables()[name]
    random.Random(0).shuffle(records)
    write_table(input_dir, "train_rows", [])
    write_table(input_dir, name, records[::2], part="first")
    stream = Tables(spark, str(input_dir)).stream(name)
    job = make_job()
    job.catch_up(stream)

    write_table(input_dir, name, records[1::2], part="second")
    original_method = getattr(job, method_name)

    def write_then_crash(*args):
        original_method(*args)
        raise ConnectionError("lost before the batch was acknowledged")

    setattr(job, method_name, write_then_crash)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    return make_job().catch_up(stream)


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_recover_after_restart(spark, awkward, folder, tmp_path, name):
    monitor_cls, static_names, statement = MONITORS[name]
    static_dfs = [getattr(Tables(spark, awkward), attr) for attr in static_names]
    make_job = partial(monitor_cls, folder / "job", *static_dfs)
    result_df = run_stream_with_crash(spark, tmp_path, name, make_job, "publish")
    assert_same_table(result_df.toArrow(), run_sql(statement, awkward))


def test_rows_are_scored_exactly_once_across_restart(spark, folder, tmp_path):
    PriorModel(0.25).save(folder / "model")
    scored_df = run_stream_with_crash(
        spark,
        tmp_path,
        "test_rows",
        lambda: Scorer(folder / "job", folder / "model"),
        "append",
    )
    assert rows(scored_df) == sorted(
        (row["id"], 0.25) for row in make_edge_case_tables()["test_rows"]
    )


def test_drift_is_zero_before_first_batch(spark, folder):
    train_df = spark.range(30).selectExpr("id", "id AS size", "'a' AS word")
    assert rows(DriftMonitor(folder, train_df).read()) == [
        ("size", 0, 0, 0, 0, None),
        ("word", 0, 0, None, None, 0),
    ]


def test_batch_rewrites_only_affected_experiments(spark, folder, tmp_path):
    monitor = AucMonitor(folder / "job")
    for batch_id, (runs, target) in enumerate([("abc", 0), ("b", 1)]):
        base_row = {"id": 1, "fold": 0, "target": target, "prediction": float(target)}
        records = [{"experiment_id": run, **base_row} for run in runs]
        write_table(tmp_path, "oof_predictions", records, part=f"part_{batch_id}")
        result_df = monitor.catch_up(
            Tables(spark, str(tmp_path)).stream("oof_predictions")
        )
    assert rows(result_df, "experiment_id", "auc") == [
        ("a", None),
        ("b", 1.0),
        ("c", None),
    ]
    for name in ("levels", "table"):
        (second_batch_dir,) = (tmp_path / "job" / name).glob("*01-changes-*")
        assert rows(spark.read.parquet(str(second_batch_dir)), "experiment_id") == [
            ("b",)
        ]
    assert list((tmp_path / "job/progress/state").rglob("*.changelog"))


def test_compaction_deletes_only_layers_from_current_run(spark, folder, monkeypatch):
    monkeypatch.setattr("foldwright.streaming.keyed_table.MOST_LAYERS", 2)
    schema = "name string, total int"
    KeyedTable(folder, ["name"], schema).upsert(
        table(spark, schema, [("a", 1), (None, 1)]), 0
    )
    resumed_table = KeyedTable(folder, ["name"], schema)
    for batch_id, change in enumerate(
        [("a", 9), ("b", 2), (None, 2), ("b", None), ("c", 3)]
    ):
        resumed_table.upsert(table(spark, schema, [change]), batch_id)
    assert rows(resumed_table.read()) == [("a", 1), ("b", None), ("c", 3), (None, 2)]
    assert sorted(int(path.name[:12]) for path in Path(folder.uri).iterdir()) == [
        0,
        2,
        3,
        4,
    ]
