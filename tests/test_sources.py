import csv
import math
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from foldwright.errors import InvalidDataError, MissingInputsError
from foldwright.functions.csv_text import split_fields
from foldwright.runtime import (
    CHECKPOINT_SETTING,
    map_concurrently,
    session_settings,
    get_shared_dir,
)
from foldwright.settings import Settings
from foldwright.sources.csv_files import CsvInputFiles, Dialect, read_typed
from foldwright.sources.inputs import Inputs
from foldwright.sources.storage import Location, sanitize_name
from tests.support import rows, table


def write(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_csv_column_types_are_inferred_across_files(spark, tmp_path):
    input_dir = write(
        tmp_path,
        train=[
            'y,key,"a, b",n,on,note',
            '1.0,1,inf,1,TRUE,"say ""hi"""',
            "0,2,NA,2,NULL,N/A",
        ],
        test=['key,"a, b",n,on,note', "3,-Infinity,2.5,false,7"],
        sample_submission=["key,y", "3,0.5"],
    )
    inputs = CsvInputFiles(spark, input_dir).load()
    assert (inputs.roles.id_column, inputs.roles.target_column) == ("key", "y")
    assert rows(inputs.train) == [
        (0, 2, None, 2.0, None, None),
        (1, 1, math.inf, 1.0, True, 'say "hi"'),
    ]
    assert rows(inputs.test) == [(3, -math.inf, 2.5, False, "7")]
    assert inputs.validate()["positive_count"] == 1


@pytest.mark.parametrize(
    ("lines", "multi_line", "complaint"),
    [
        # These files are intentionally malformed.
        (["key,y", "1,0", "2,1,surplus"], False, "more fields"),
        (["key,y", "2,1,,LOST"], False, "more fields"),
        (["key,y", "2,1,NULL,LOST"], True, "more fields"),
        (["key,x,y", '1,"a', 'b",0'], False, "read it as multi-line"),
        (["key,x,y", '1,"a,0', "2,b,1"], True, "unclosed quote"),
        (["key,x,y", '1,5" disk,0', '2,3" disk,1'], True, "stray quote"),
        (["key,x,x,y", "1,2,3,0"], False, "repeats a name"),
        (["key,y", "1,0", "key,y"], False, "repeats its header"),
        ([], False, "no header"),
    ],
)
def test_malformed_csv_is_rejected(folder, tmp_path, lines, multi_line, complaint):
    write(tmp_path, train=lines)
    with pytest.raises(InvalidDataError, match=complaint):
        read_typed([folder / "train.csv"], Dialect(multi_line))


def test_quoted_newlines_are_preserved_across_file_splits(spark, tmp_path):
    notes = ["a\nb", '"\n\n"', "\r\n,\\", " é ", "key,size,note\n" * 40]
    values = [(i, i / 2, notes[i % 5]) for i in range(50)]
    with (tmp_path / "train.csv").open("w", newline="", encoding="utf-8") as file:
        padded = [(key, f" {size} ", note) for key, size, note in values]
        csv.writer(file).writerows([("key", "size", "note"), *padded])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    (loaded_df,) = read_typed(
        [Location(session, f"{tmp_path}/train.csv")], Dialect(multi_line=True)
    )
    assert rows(loaded_df) == values


def test_load_uses_first_matching_directory_and_lists_missing_files(spark, tmp_path):
    first_dir = write(tmp_path / "first", sample_submission=["key,y", "3,0.5"])
    second_dir = write(tmp_path / "second", sample_submission=["other,columns"])
    with pytest.raises(MissingInputsError, match="train.csv, test.csv") as exc_info:
        CsvInputFiles(spark, str(tmp_path), first_dir, second_dir).load()
    assert exc_info.value.known["sample_columns"] == ["key", "y"]


@pytest.mark.parametrize(
    ("labels", "template_ids", "complaint"),
    [
        (["0", "1"], [3, 3], "unmatched_template_ids=1"),
        (["0", "1", None, "yes", "2"], [3], "bad_targets=3"),
        (["1", "1"], [3], "absent_classes=1"),
        ([], [3], "absent_classes=2"),
    ],
)
def test_invalid_inputs_are_rejected(spark, labels, template_ids, complaint):
    inputs = Inputs.from_tables(
        table(
            spark, "k int, x int, y string", [(i, 0, y) for i, y in enumerate(labels)]
        ),
        table(spark, "k int, x int", [(3, 0)]),
        table(spark, "k int, y double", [(row_id, 0.5) for row_id in template_ids]),
    )
    with pytest.raises(InvalidDataError, match=complaint):
        inputs.validate()


@pytest.mark.parametrize(
    ("train", "test", "pinned", "complaint"),
    [
        ("k int, x int, y int", "x int, k int", None, "order_differs"),
        ("k int, x int, y int", "k int, x int", "x", "role meant for 'x'"),
    ],
)
def test_invalid_headers_are_rejected(spark, train, test, pinned, complaint):
    tables = [table(spark, schema, []) for schema in (train, test, "k int, y int")]
    with pytest.raises(InvalidDataError, match=complaint):
        Inputs.from_tables(*tables, id_column=pinned)


def test_split_fields_handles_long_quoted_fields(spark):
    fields = ["", 'a"b,' * 50_000, "plain", ""]
    line = ",".join(
        '"' + field.replace('"', '""') + '"' if field else "" for field in fields
    )
    lines_df = table(spark, "line string", [(line,)])
    assert lines_df.selectExpr(split_fields("line")).first()[0] == fields


def test_write_json_converts_non_finite_values_to_null(folder):
    (folder / "a/b.json").write_json({"x": [math.nan, {"y": -math.inf}], "text": "ä"})
    assert (folder / "a/b.json").read_json() == {"x": [None, {"y": None}], "text": "ä"}
    assert (folder / "absent.json").read_json() == {}


def test_move_fails_if_destination_exists(folder):
    assert (
        (folder / "a").claim()
        and (folder / "b/c").claim()
        and not (folder / "a").claim()
    )
    with pytest.raises(FileExistsError):
        (folder / "a").move_to(folder / "b")


def test_sanitize_name_returns_unique_safe_path_segments():
    names = ["a/b", "a-b", "a*b", "..", "", "_hidden", "x" * 400, "x" * 401]
    sanitized = {sanitize_name(name) for name in names}
    assert len(sanitized) == len(names) and "a-b" in sanitized
    assert all(
        0 < len(name) < 200 and name[0] not in "._" and "/" not in name
        for name in sanitized
    )


def test_settings_file_extends_base_file(tmp_path):
    (tmp_path / "base.toml").write_text("seed = 7\n[trees.gbt_text]\ndepth = 3\n")
    (tmp_path / "own.toml").write_text(
        'extends = "base.toml"\n[trees.gbt_text]\nrate = 0.1\n'
    )
    settings = Settings.from_file(tmp_path / "own.toml")
    tree_params = settings.trees["gbt_text"]
    assert (settings.fold_version, tree_params.depth, tree_params.rate) == (
        "folds_s7",
        3,
        0.1,
    )
    assert Settings().trees["gbt_text"].depth == 8


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    get_shared_dir(
        SimpleNamespace(sparkContext=context, conf={CHECKPOINT_SETTING: "/shared"})
    )
    assert checkpoint_dirs == ["/shared"]


def test_map_concurrently_skips_pending_tasks_after_error(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: (started.append(n), 1 / n), [2, 0, 1], threads=1
        )
    assert started == [2, 0]


def test_overlapping_session_settings_restore_original_value(spark):
    conf_key = "spark.foldwright.example"
    first, second = (ExitStack() for _ in range(2))
    for stack in (first, second):
        stack.enter_context(session_settings(spark, {conf_key: "changed"}))
    first.close()
    assert spark.conf.get(conf_key) == "changed"
    second.close()
    assert spark.conf.get(conf_key, None) is None
