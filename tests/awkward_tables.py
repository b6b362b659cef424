"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldwright.queries.common_sql import COLUMNS, FEATURES
from foldwright.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SCHEMAS = {
    **{
        name: dict(map(str.split, ddl.split(",")))
        for name, ddl in TABLE_SCHEMAS.items()
    },
    "train_rows": COLUMNS,
    "test_rows": {"id": "bigint", **FEATURES},
    "submission_template": {"id": "bigint", "addicted_label": "double"},
}
# Strings that differ only in case, whitespace or Unicode form, or sort differently in UTF-16.
_TEXTS = ["", "a", "A", " a", "\u00e9", "e\u0301", "\uffee", "\U0001f4f1", "10", "2"]
_TEXTS.append('it\'s \\ "so"')
_BAD_PREDICTIONS = [None, nan, inf, -inf, -0.1, 1.5]
_MODELS = ["dummy", "logistic", "gbt_native", "gbt_text", "gbt_ordinal", "Logistic"]
_START_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def write_table(
    folder: Path, name: str, rows: list[dict], part: str | None = None
) -> None:
    """Write a standard table as a single Parquet file, or add a part file to its directory."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in _SCHEMAS[name].items()}
    )
    path = folder / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"{part}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = [-5, 0, *rng.sample(range(1, 5000), 794), *range(2**53, 2**53 + 4)]
    rng.shuffle(ids)
    train = [
        {"id": i, **_make_feature_row(rng), "addicted_label": int(rng.random() < 0.7)}
        for i in ids
    ]
    folds = [
        {"id": row["id"], "fold": rng.randrange(5), "target": row["addicted_label"]}
        for row in train
    ]
    # Values unique to one fold: one flips the inferred feature type, one mimics the null sentinel.
    train[20] |= {"social_app_count": 99, "occupation": "__MISSING__"}
    folds = [*folds[10:], {"id": 10**9, "fold": 1, "target": 0}]

    test = [{"id": 6000 + idx, **_make_feature_row(rng)} for idx in range(120)]
    test[0] |= {"gender": "new", "age": 1000, "app_spend": -inf, "stress_level": 11}
    test += [
        train[20],
        train[21] | {"id": 7000},
        {"id": train[22]["id"], **_make_feature_row(rng)},
    ]
    ledger = _make_ledger(rng)
    return {
        "train_rows": train,
        "test_rows": test,
        "submission_template": [
            {"id": row["id"], "addicted_label": None} for row in test
        ],
        "fold_assignments": folds,
        "archived_folds": _make_archived_folds(rng, folds, train),
        "oof_predictions": _make_oof_predictions(rng, folds, ledger),
        "test_predictions": _make_test_predictions(rng, test, ledger),
        "experiment_ledger": ledger,
        "ledger_arrivals": _make_ledger_arrivals(rng),
        "run_importances": _make_importances(rng, ledger),
        "artifact_documents": _make_json_documents(),
        "csv_lines": _make_csv_lines(rng),
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    for name, rows in make_edge_case_tables(seed).items():
        write_table(folder, name, rows)


def _make_feature_row(rng: random.Random) -> dict:
    """Generate a feature row. About a third have only missing values and so are duplicates."""
    if rng.random() < 1 / 3:
        return {
            n: rng.choice([None, nan]) if t == "double" else None
            for n, t in FEATURES.items()
        }

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.15 else value

    return {
        "age": maybe_corrupt(rng.randint(10, 70), -1, 999, -(2**31)),
        "gender": maybe_corrupt(rng.choice(_TEXTS), "__MISSING__"),
        "occupation": maybe_corrupt(rng.choice(["office", "care"])),
        "device_model": maybe_corrupt(f"model {rng.randrange(3000)}"),
        "screen_hours": maybe_corrupt(round(rng.gauss(6, 2), 1), nan, inf, -inf),
        "social_hours": maybe_corrupt(rng.random(), nan, inf),
        "gaming_hours": maybe_corrupt(
            rng.choice([0.0, -0.0, 2.0, 0.25, 1e7, 0.0005]), nan, inf, -inf
        ),
        "sleep_hours": rng.choice([None, nan]),
        "unlocks": 5 if rng.random() < 0.85 else rng.randrange(400),
        "notifications": maybe_corrupt(int(rng.expovariate(0.01))),
        "session_seconds": maybe_corrupt(1e6 + rng.random() * 1000),
        "app_spend": maybe_corrupt(rng.choice([0.0, -0.0, round(rng.gauss(0, 30), 2)])),
        "leisure_log_ratio": maybe_corrupt(0.1),
        "stress_level": maybe_corrupt(rng.randint(1, 10)),
        "social_app_count": rng.randrange(20),
        "uses_app_limits": maybe_corrupt(rng.random() < 0.5),
        "usage_reasons": maybe_corrupt(
            rng.choice(["news", "a|b", "x" * 3000 + "1", "x" * 3000 + "2"])
        ),
        "form_version": 3,
    }


def _make_archived_folds(
    rng: random.Random, folds: list[dict], train: list[dict]
) -> list[dict]:
    versions = {
        "same": folds,
        "sound": [
            {"id": row["id"], "fold": idx % 5, "target": row["addicted_label"]}
            for idx, row in enumerate(train)
        ],
        "Same": folds + folds[:3],
        "one_class": [row for row in folds if row["fold"] != 2 or row["target"]],
        "nulls": [{"id": None, "fold": None, "target": None}] * 2,
        "wild": [
            {
                "id": rng.choice([None, row["id"], 0]),
                "fold": rng.choice([None, -1, 5, 64, row["fold"]]),
                "target": rng.choice([None, 0, 1, 2]),
            }
            for row in folds[:200]
        ],
    }
    return [
        {"fold_version": name, **row} for name, rows in versions.items() for row in rows
    ]


def _make_ledger(rng: random.Random) -> list[dict]:
    iteration_values = [
        "[]",
        None,
        "[412, 3",
        "[1,2]",
        " [ 7 ] ",
        "[1.5]",
        '["1"]',
        "[1] x",
        "[01]",
        "[1,]",
    ]
    iteration_values += [
        "[-4, -1, 0]",
        "[1, null]",
        "5",
        "[1500, 1500, 1500, 1500, 1500]",
        "[15000, 1500]",
    ]
    rows = []
    for entry_no in rng.sample(range(1000), 150):
        metric_cols = [
            "full_oof_auc",
            "std_fold_auc",
            *(f"fold_{k}_auc" for k in range(5)),
        ]
        rows.append(
            {
                "experiment_id": f"run{entry_no}",
                "entry_no": entry_no,
                "planned_experiment_id": rng.choice(
                    [None, *(f"plan{k}" for k in range(20))]
                ),
                "logged_at": _START_TIME + timedelta(days=rng.randrange(4)),
                "status": rng.choice(["COMPLETE"] * 4 + ["complete", "FAILED", None]),
                "model": rng.choice(_MODELS),
                "feature_version": rng.choice(["raw_v1", "missing_v1"]),
                "random_state": rng.choice([None, 7]),
                "best_iterations": rng.choice(iteration_values),
                **{
                    name: rng.choice([None, nan, 0.5, 0.625, 0.75])
                    for name in metric_cols
                },
            }
        )
    return rows


def _make_oof_predictions(
    rng: random.Random, folds: list[dict], ledger: list[dict]
) -> list[dict]:
    score_fns = [
        rng.random,
        lambda: 0.25,
        lambda: rng.choice([0.0, -0.0, 0.5, 1.0]),
        lambda: 0.5 + rng.randrange(1000) * 1e-9,
    ]
    rows = []
    for experiment_id in [
        *(entry["experiment_id"] for entry in ledger),
        "not in the ledger",
    ]:
        score_fn = rng.choice(score_fns)
        for row in rng.choices(folds[-60:], k=rng.choice([0, 1, 40, 150])):
            row = {"experiment_id": experiment_id, **row, "prediction": score_fn()}
            if rng.random() < 0.1:
                edge_cases = {
                    "fold": [None, 5, 0],
                    "target": [None, 2, 0],
                    "prediction": _BAD_PREDICTIONS,
                }
                column = rng.choice(list(edge_cases))
                row[column] = rng.choice(edge_cases[column])
            rows.append(row)
    return rows + [
        {"experiment_id": "whole", **row, "prediction": rng.random()} for row in folds
    ]


def _make_test_predictions(
    rng: random.Random, test: list[dict], ledger: list[dict]
) -> list[dict]:
    def make_valid_rows() -> list[dict]:
        return [
            {
                "id": row["id"],
                "prediction": rng.choice([rng.random(), 0.0, 1.0, 1e-300]),
            }
            for row in test
        ]

    completed_ids = [
        entry["experiment_id"] for entry in ledger if entry["status"] == "COMPLETE"
    ]
    files = {
        f"{experiment_id}_test.csv": make_valid_rows()
        for experiment_id in completed_ids
    }
    files |= {
        name: make_valid_rows()
        for name in ("x.csv", "x_test", "../a b/*ü_test_test.csv", "", "007")
    }
    files |= {
        "short.csv": make_valid_rows()[1:],
        "repeated.csv": make_valid_rows() + make_valid_rows()[:1],
        "swapped.csv": [*make_valid_rows()[1:], {"id": None, "prediction": 0.5}],
        "unknown.csv": [*make_valid_rows(), {"id": 1, "prediction": 0.5}],
    }
    for idx, value in enumerate(_BAD_PREDICTIONS):
        files[f"bad{idx}.csv"] = [
            *make_valid_rows()[1:],
            {"id": test[0]["id"], "prediction": value},
        ]
    return [{"file_name": name, **row} for name, rows in files.items() for row in rows]


def _make_ledger_arrivals(rng: random.Random) -> list[dict]:
    rows = [
        {
            "arrival_no": arrival_no,
            "experiment_id": rng.choice(
                [None, f"run{rng.randrange(1000)}", f"new{arrival_no % 40}", "NEW1"]
            ),
            "logged_at": _START_TIME + timedelta(days=rng.randrange(3)),
            "status": rng.choice(["COMPLETE", "complete", None]),
            "model": rng.choice(_MODELS),
            "feature_version": rng.choice(["raw_v1"] * 8 + ["missing_v1"]),
            "full_oof_auc": rng.choice([None, nan, inf, 0.75]),
            "error_text": rng.choice([None, "", "\U0001f4f1" * 2100]),
            "worker_pool": rng.choice([None, "east"]),
        }
        for arrival_no in range(120)
    ]
    return rng.sample(rows + rows[::4], 150)


def _make_importances(rng: random.Random, ledger: list[dict]) -> list[dict]:
    rows = [
        {
            "experiment_id": experiment_id,
            "fold": fold,
            "feature": feature,
            "importance": rng.choice(
                [None, nan, inf, -1.0, 0.0, 0.0, 3.0, rng.random()]
            ),
        }
        for experiment_id in [
            *(entry["experiment_id"] for entry in ledger[:40]),
            "not in the ledger",
        ]
        for fold in range(2)
        for feature in ("age", "Age", "gender")
    ]
    return rows + rows[::5]


def _make_json_documents() -> list[dict]:
    valid = json.dumps(
        {
            "experiment_id": 'l\u00e4uft "so"',
            "model": None,
            "oof_auc": 0.75,
            "created_at": "2026-02-23T16:27:10.5+02:00",
            "prediction_summary": {"min": 1e-5, "max": 1, "mean": 0.5, "rows": 12},
            "source_prediction": "D:\\runs\\a.csv",
        },
        indent=2,
    )
    payloads = [
        *(valid, f"\n {valid}\n", "{}", '{"Model": "other case"}'),
        '{"oof_auc": "high", "model": "kept", "created_at": "soon", "prediction_summary": 3}',
        '{"created_at": "2026-02-30T00:00:00Z", "prediction_summary": {"rows": "x", "min": 0}}',
        '{"created_at": "2026-02-03T04:05:06"}',
        *(
            valid[:-1],
            valid[:40],
            valid + " x",
            valid + valid,
            f"{valid}, {valid}",
            valid + "]",
        ),
        *(f"[{valid}]", "", "null", "3", "{'model': 'single quotes'}"),
    ]
    paths = [
        f"submissions/submission_{idx:02d}_metadata.json"
        for idx in range(len(payloads))
    ]
    unmatched_paths = [
        "Submissions/submission_z_metadata.json",
        "models/z/metadata.json",
    ]
    documents = [
        *zip(paths, payloads, strict=True),
        *((path, valid) for path in unmatched_paths),
    ]
    return [{"file_path": path, "json_text": payload} for path, payload in documents]


def _make_csv_lines(rng: random.Random) -> list[dict]:
    tokens = [
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        "None",
        '"NA"',
        "nan",
        " 1",
        "1",
        "+7",
        "-0",
        "64.0",
    ]
    tokens += [
        ".5",
        "5.",
        "1e3",
        "1e999",
        "1d",
        "0x1",
        "inf",
        "-Infinity",
        "INF",
        "TRUE",
        "yes",
    ]
    tokens += [
        "2147483648",
        "9223372036854775808",
        "\u0661",
        '"a,b"',
        '"say ""hi"""',
        '""',
    ]
    wide_lines = [
        ",".join(rng.choices(tokens, k=rng.choice([1, 19, 20, 20, 20, 22])))
        for _ in range(80)
    ]
    header = ",".join(COLUMNS)
    train = ["k,x,y", "1,5,0", "2,NA,1.0"]
    test = ["k,x", "3,inf"]
    sample = ["y,k", "0.5,3"]
    deliveries = {
        "sound": (train, test, sample),
        "007": (
            [*train, "", "2,NA,1.0", "2,,1.0", "4,7,+1e0"],
            [*test, "5"],
            [*sample, ",5"],
        ),
        "a/b c": (
            ['"y","k",Age,age,delivery,"a.`b`, c",', "1,1,true,x,1,2,3", "0,2,FALSE"],
            ['k,Age,age,delivery,"a.`b`, c",'],
            ["k,y"],
        ),
        "wide": (
            [header, *wide_lines, *wide_lines[:5]],
            [header.rpartition(",")[0], "NA", "1", "1"],
            ["id,addicted_label", "null,0", "1,0", "01,0"],
        ),
        "one_type_each": (
            [",".join(f"c{idx}" for idx in range(len(tokens))), ",".join(tokens)],
        ),
        "headers_only": (["id,addicted_label"], ["id"], ["id,addicted_label"]),
        "overlong": ([*train, "1,2,0,extra"], test, sample),
        "other_ids": (train, [*test, "NA,1"], [*sample, "0.5,"]),
        "one_class": (train[:2], test, sample),
        "worded_label": ([*train, "3,1,yes"], test, sample),
        "repeated_name": (["k,x,x,y"], ["k,x,x"], sample),
        "test_only": (train, ["k,x,X"], sample),
        "no_target": (["k,x"], test, sample),
        "two_ids": (train, test, ["k,x,y"]),
        "no_prediction": (train, test, ["k"]),
        "reordered": (train, ["x,k"], sample),
        "../no test": (train, None, ['"a,b",c', "1,2", "", "1,2"]),
    }
    file_names = ("train.csv", "test.csv", "sample_submission.csv")
    rows = [
        (delivery, file_name, 3 * idx, line)
        for delivery, files in deliveries.items()
        for file_name, lines in zip(file_names, files, strict=False)
        for idx, line in enumerate(lines or [])
    ]
    rows += [("headless", "train.csv", 1, "1,2"), ("sound", "Train.csv", 0, "other")]
    rows += [("sound", "Train.csv", 1, "too,many,fields,here")]
    return [dict(zip(_SCHEMAS["csv_lines"], row, strict=True)) for row in rows]
