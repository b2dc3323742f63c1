"""Tests for file reads, writes and safe output replacement. All file contents are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablemend.jobs.spec import TableSpec
from tablemend.queries import experiments, files, profile
from tablemend.sources import deliveries, storage, versions
from tablemend.sources.deliveries import Field
from tablemend.sources.files import (
    resolve_file_format,
    publish_table,
    read_table,
    write_table,
)
from tests.helpers import make_single_column_df, read_stored_rows, table, collect_column

LAYOUT = (Field("Id", "id", "bigint"), Field("Some Label", "label", "string"))


def _read_output_text(spark, path: Path) -> str:
    folder = Path(versions.resolve_current_folder(spark, str(path)))
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(folder.glob("part-*"))
    )


def test_csv_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "visits.csv"
    path.write_text(
        'Id,Blood Pressure,n.days,Note\n1,1.5,3,"two\nlines"\n2,NA,,None\n3,inf,4,7\n'
    )
    df = read_table(spark, str(path), row_id="Id")
    assert df.dtypes == [
        ("row_id", "bigint"),
        ("Blood Pressure", "double"),
        ("n.days", "double"),
        ("Note", "string"),
    ]
    assert sorted(df.collect()) == [
        (1, 1.5, 3, "two\nlines"),
        (2, None, None, None),
        (3, None, 4, "7"),
    ]


def test_reads_json_array_of_records(spark, tmp_path):
    path = tmp_path / "visits.json"
    path.write_text(json.dumps([{"x": 1}, {"x": None}, {"x": 3}], indent=2))
    assert collect_column(
        read_table(spark, str(path), row_id=True, multiLine=True)
    ) == [1, None, 3]


def test_resolves_format_from_argument_extension_or_fallback(spark, tmp_path):
    assert resolve_file_format("a.csv", "json") == "json"
    assert (
        resolve_file_format("a.csv")
        == resolve_file_format("a.dat", fallback="csv")
        == "csv"
    )
    for args in (("a.dat",), ("a.CSV",), ("a.csv", "xlsx")):
        with pytest.raises(ValueError, match="format"):
            resolve_file_format(*args)
    with pytest.raises(AnalysisException):
        read_table(spark, f"{tmp_path}/absent.csv")


@pytest.fixture
def small_pieces(spark):
    """Lower the maximum partition size so that files are split across tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("small_pieces", "either_plan")
def test_row_ids_are_ordered_by_file_name_and_position(spark, tmp_path):
    for name, values in (
        ("b.csv", range(10, 900)),
        ("a.csv", range(10)),
        ("c.csv", range(900, 910)),
    ):
        (tmp_path / name).write_text("x\n" + "".join(f"{value}\n" for value in values))
    df = read_table(spark, str(tmp_path), "csv", row_id=True)
    assert sorted(df.collect()) == [(i, i) for i in range(910)]


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    ("separator", "field", "value", "is_shared"),
    [
        (",", '"a, ""b"""', 'a, "b"', True),
        (";", '6" tall', '6" tall', True),
        (",", '"two\nlines"', "two\nlines", False),
        (";", '"a;""\nb"', 'a;"\nb', False),
    ],
)
def test_csv_is_split_across_tasks_unless_multiline(
    spark, tmp_path, monkeypatch, separator, field, value, is_shared
):
    def stage_spy(df, label: str, stage=storage.stage):
        partition_counts.extend(
            df.rdd.getNumPartitions()
            for file in df.inputFiles()
            if file.endswith(".csv")
        )
        return stage(df, label)

    partition_counts = []
    monkeypatch.setattr(storage, "stage", stage_spy)
    lines = ["row_id,note", *(f"{row_id},plain" for row_id in range(500)), "500,"]
    (tmp_path / "t.csv").write_text(
        "\n".join(lines).replace(",", separator) + field + "\n"
    )
    loaded_df = TableSpec(["note"], "note", reading={"sep": separator}).read(
        spark, f"{tmp_path}/t.csv"
    )
    assert collect_column(loaded_df, "note") == ["plain"] * 500 + [value]
    assert [n_partitions > 1 for n_partitions in partition_counts] == [is_shared]


def test_selects_row_id_column_by_position(spark, tmp_path):
    (tmp_path / "t.csv").write_text(",x\n7,a\n3,b\n")
    (tmp_path / "t.json").write_text('{"x": "a"}\n')
    assert read_table(spark, f"{tmp_path}/t.csv", row_id=0).columns == ["row_id", "x"]
    assert collect_column(read_table(spark, f"{tmp_path}/t.csv", row_id=0)) == [
        "b",
        "a",
    ]
    assert read_table(spark, f"{tmp_path}/t.json", row_id=0).columns == ["x"]
    with pytest.raises(ValueError, match="position 2"):
        read_table(spark, f"{tmp_path}/t.csv", row_id=2)


def test_saves_pandas_style_csv_and_json(spark, awkward_dir, tmp_path):
    files.load_saved_files(spark, awkward_dir, str(tmp_path))
    assert _read_output_text(spark, tmp_path / "patients.csv").startswith(
        ",age,gender,"
    )
    documents = [
        file.read_text(encoding="utf-8")
        for file in (tmp_path / "patients.json").rglob("part-*")
    ]
    assert all(document.startswith('[\n  {\n    "age"') for document in documents)
    assert sum(len(json.loads(document)) for document in documents) == len(
        read_stored_rows(awkward_dir, "patients")
    )


def test_duplicate_arrivals_get_distinct_row_ids(spark, awkward_dir):
    actual = (
        files.number_arrivals(spark, awkward_dir)
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )
    assert actual == [
        {"row_id": index} | row
        for index, row in enumerate(read_stored_rows(awkward_dir, "arrivals"))
    ]


@pytest.mark.usefixtures("small_pieces")
def test_load_folder_loads_or_quarantines_every_record(spark, tmp_path):
    input_dir = tmp_path / "in [box]"
    input_dir.mkdir()
    (input_dir / "a 1%.csv").write_text(
        "Id,Some Label\n" + "1,yes\n" * 400 + 'Id,Some Label\n2,NA\n\n3\n4,"cut\n'
    )
    (input_dir / "b.json").write_text('{"Some Label": "no", "Id": "5"}\n{"Id": 6\n')
    (input_dir / "c.dat").write_text("7,yes\n")
    loaded = deliveries.load_folder(spark, str(input_dir), LAYOUT, f"{tmp_path}/out")
    assert sorted(loaded.quarantine.collect()) == [
        ("a 1%.csv", "3"),
        ("a 1%.csv", '4,"cut'),
        ("b.json", '{"Id": 6'),
    ]
    assert loaded.records.where("id = 5").collect() == [("b.json", 5, "no")]
    report_df = deliveries.summarize_loaded_files(
        deliveries.list_input_files(spark, str(input_dir)), loaded, "label"
    )
    assert sorted(report_df.collect()) == [
        ("a 1%.csv", "csv", 402, 2, 1),
        ("b.json", "json", 1, 1, 0),
        ("c.dat", "unsupported", None, None, None),
    ]


def test_json_output_keeps_null_fields_and_unescaped_unicode(spark, tmp_path):
    write_table(
        table(spark, "x string, y double", [("ü", float("nan"))]), f"{tmp_path}/t.json"
    )
    assert _read_output_text(spark, tmp_path / "t.json") == '{"x":"ü","y":null}\n'


def test_write_table_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "t.csv").write_text("precious")
    with pytest.raises(AnalysisException):
        write_table(make_single_column_df(spark, "int", [1]), f"{tmp_path}/t.csv")
    assert (tmp_path / "t.csv").read_text() == "precious"


def test_publish_table_overwrites_atomically(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    publish_table(make_single_column_df(spark, "int", [1, 2]), path)
    publish_table(read_table(spark, path).withColumn("x", F.col("x") + 1), path)
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(
            read_table(spark, path).withColumn(
                "x", F.raise_error("made-up failure").cast("int")
            ),
            path,
        )
    assert collect_column(read_table(spark, path)) == [2, 3]


def test_best_params_are_exported_per_study(spark, awkward_dir, tmp_path):
    best_rows = experiments.best_params_export(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    studies = map(
        json.loads, _read_output_text(spark, tmp_path / "best_params.json").splitlines()
    )
    exported = {
        (study["study_id"], model): params
        for study in studies
        for model, params in study["families"].items()
    }
    assert exported == {
        (row.study_id, row.model): json.loads(row.params) for row in best_rows
    }


def test_profile_session_publishes_every_report(spark, awkward_dir, tmp_path):
    profile.profile_session(spark, awkward_dir, str(tmp_path))
    row_counts = {
        path.stem: read_table(spark, str(path)).count() for path in tmp_path.iterdir()
    }
    assert len(row_counts) == 16
    assert all(row_counts.values())
    assert (row_counts["first_rows"], row_counts["correlation_matrix"]) == (5, 17 * 17)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in storage.stage(spark.range(3), "numbers").inputFiles()
    )
    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_checkpoint_setting_overrides_spark_context_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    storage.checkpoint(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    storage.checkpoint(spark.range(3))
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    assert spark.conf.get(storage.CHECKPOINT_SETTING) in checkpoint_dir
    assert not list(tmp_path.rglob("rdd-*"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
