"""Test the CLI commands on a synthetic CSV file unrelated to the patient tables."""

from __future__ import annotations

import json
import random
from dataclasses import asdict
from pathlib import Path

import pytest

from tablemend.cli import main
from tablemend.queries.patients import PATIENTS
from tablemend.sources.files import read_table

SPEC = {
    "columns": ["Wing Span", "Weight", "Coast", "Ring No.", "Kind of Bird"],
    "target": "Kind of Bird",
    "noise": ["Ring No."],
    "categorical": ["Coast"],
    "watched": ["Weight"],
    "non_negative": ["Weight"],
    "fills": {"Weight": "median", "Coast": "random"},
    "scaling": {"Wing Span": "standard", "Weight": "minmax"},
}
MISCLASSIFIED_PREDICATE = "(`Wing Span` > 75) != ({} = 'gull')"


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    rng, lines = random.Random(6), []
    for ring_number in range(200):
        wingspan, species = rng.choice([(30, "wren"), (120, "gull")])
        weight = rng.choice(["NA", -40, 55, 70.5])
        coast = rng.choice(["east", "west", ""])
        lines.append(
            f"{rng.gauss(wingspan, 5):.1f},{weight},{coast},{ring_number},{species if ring_number % 5 else ''}"
        )
    for name in ("birds.csv", "birds.dat"):
        (tmp_path / name).write_text(
            "\n".join([",".join(SPEC["columns"]), *lines, *lines[:9]])
        )
    (tmp_path / "spec.json").write_text(json.dumps(SPEC))
    return tmp_path


def _run_cli(folder: Path, command: str) -> None:
    main(
        [
            *(arg.replace("@", f"{folder}/") for arg in command.split()),
            "--output",
            f"{folder}/out",
        ]
    )


def test_example_spec_matches_patients_spec():
    example_path = Path(__file__).parents[1] / "examples" / "patients.json"
    assert json.loads(example_path.read_text()) == json.loads(
        json.dumps(asdict(PATIENTS))
    )


def test_profile(folder, capsys):
    _run_cli(folder, "profile @birds.csv --spec @spec.json")
    assert "Wing Span" in capsys.readouterr().out


def test_clean_prepare_and_compare(spark, folder):
    _run_cli(folder, "clean @birds.csv --spec @spec.json --format json")
    cleaned = read_table(spark, f"{folder}/out/cleaned.json")
    assert (
        cleaned.filter("Weight > 0 AND Coast IS NOT NULL").count()
        == cleaned.count()
        == 200
    )
    _run_cli(folder, "prepare @birds.csv --spec @spec.json")
    _run_cli(
        folder,
        "compare @out/labelled.csv @out/unlabelled.csv --spec @spec.json --alpha 0.001",
    )
    assert [
        row.verdict
        for row in read_table(spark, f"{folder}/out/drift_report.csv").collect()
    ] == ["same"] * 3


def test_train_with_unknown_file_extension_then_complete_and_explain(spark, folder):
    train_args = [
        "train",
        f"{folder}/birds.dat",
        "--output",
        f"{folder}/out",
        "--family",
        "svm",
        "--target",
    ]
    with pytest.raises(ValueError, match="no column 'Kind'"):
        main([*train_args, "Kind"])
    main(
        [
            *train_args,
            "Kind of Bird",
            "--tuning",
            "default",
            "--feature",
            "Wing Span",
            "--feature",
            "Coast",
        ]
    )
    _run_cli(folder, "complete @birds.csv --spec @spec.json --model @out/best_model")
    predicted = read_table(spark, f"{folder}/out/predicted.csv")
    assert (
        predicted.count(),
        predicted.filter(MISCLASSIFIED_PREDICATE.format("`Kind of Bird`")).count(),
    ) == (40, 0)
    _run_cli(folder, "explain @birds.csv --model @out/best_model")
    top_features = (
        read_table(spark, f"{folder}/out/attribution_summary.parquet")
        .filter("feature_rank = 1")
        .collect()
    )
    assert [row.feature for row in top_features] == ["Wing Span"] * 2


def test_complete_then_predict_with_saved_preparation(spark, folder):
    _run_cli(
        folder,
        "complete @birds.csv --spec @spec.json --family logistic_regression --trials 3",
    )
    _run_cli(
        folder,
        "predict @birds.csv --model @out/best_model --preparation @out/preparation",
    )
    predictions = read_table(spark, f"{folder}/out/predictions.parquet")
    assert (
        predictions.count(),
        predictions.filter(MISCLASSIFIED_PREDICATE.format("predicted")).count(),
    ) == (209, 0)
