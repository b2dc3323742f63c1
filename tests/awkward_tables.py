"""Tiny patient tables with hot keys, empty and constant columns, and deliberately corrupted text.

All records, notes and raw input lines are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablemend.queries.patients import NUMERIC_FEATURES, RECORD_LAYOUT

CONDITIONS = [
    "Healthy",
    "Healthy",
    "Healthy",
    "Diabetes",
    "healthy",
    "Ästhma",
    "",
    "MISSING",
    None,
    None,
]
NOTES = [
    None,
    "",
    " ",
    "NA",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\ncrlf",
    " padded ",
    "\U0001f600",
    "～",
    "é",
    "é",
    '"',
    "#hash",
    "x" * 5000,
    "x" * 4999 + "y",
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
HEADER = ",".join(field.heading for field in RECORD_LAYOUT)


def write(output_dir: Path, schemas_from: str) -> None:
    rng = random.Random(7)
    patients = _make_patients(rng)
    row_ids = [row["row_id"] for row in patients]
    tables = {
        "patients": patients,
        "arrivals": _make_arrivals(rng),
        "intake_lines": _make_intake_lines(),
        "visit_notes": _make_visit_notes(rng, row_ids),
        "holdout_predictions": _make_holdout_predictions(rng, row_ids),
        "result_history": _make_result_history(rng),
        "search_trials": _make_search_trials(rng),
        "model_trees": _make_model_trees(rng),
    }
    _write_tables(output_dir, tables, schemas_from, rng)


def write_learnable_dataset(output_dir: Path, schemas_from: str) -> None:
    """Write a dataset labelled by ``true_condition``, apart from a few edge-case rows and a singleton class."""
    rng = random.Random(11)

    def sample_visit() -> dict:
        glucose, pressure = rng.choice([(90, 115), (90, 115), (190, 115), (90, 170)])
        return _make_visit(rng) | {
            "glucose": rng.gauss(glucose, 8),
            "blood_pressure": rng.gauss(pressure, 6),
        }

    visits = [sample_visit() for _ in range(600)]
    visits = [
        visit
        | {"medical_condition": true_condition(visit) if rng.random() < 0.85 else None}
        for visit in visits
    ]
    visits += [visits[0]] * 30 + [
        visits[1] | {"glucose": missing} for missing in MISSING_VALUES
    ]
    visits += [
        {},
        {"medical_condition": "Healthy"},
        sample_visit() | {"medical_condition": "NA"},
    ]
    arrivals = [
        sample_visit()
        | {"arrival_id": i, "gender": "F", "sent_at": datetime(2025, 1, 1)}
        for i in range(60)
    ]
    params_by_model = {
        "svm": {"c": 2.0, "kernel": "linear", "gamma": "auto"},
        "boosted_trees": {
            "rounds": 5,
            "rate": 0.3,
            "max_depth": 3,
            "row_share": 0.8,
            "feature_share": 0.9,
        },
        "logistic_regression": {"c": 1.0, "form": "no such form"},
        "retired_family": {},
    }
    tables = {
        "patients": [
            visit | {"row_id": 2**33 + 5 * i} for i, visit in enumerate(visits)
        ],
        "arrivals": arrivals + arrivals[:20],
        "search_trials": [
            {
                "study_id": study_id,
                "model": model,
                "trial_no": 0,
                "params": json.dumps(params),
                "cv_accuracy": score,
            }
            for model, best_params in params_by_model.items()
            for study_id, params, score in (
                (1, {}, 0.5),
                (2, best_params, 0.9),
                (3, {}, None),
            )
        ],
    }
    _write_tables(output_dir, tables, schemas_from, rng)


def true_condition(visit: dict) -> str:
    if visit["glucose"] > 140:
        return "Diabetes"
    return 'Hyper, "tensión" ' if visit["blood_pressure"] > 142 else "Healthy"


def _write_tables(
    output_dir: Path,
    tables: dict[str, list[dict]],
    schemas_from: str,
    rng: random.Random,
) -> None:
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{schemas_from}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _make_visit(rng: random.Random) -> dict:
    def sample_value(
        mean: float, stddev: float, missing_rate: float = 0.02
    ) -> float | None:
        return (
            rng.choice(MISSING_VALUES)
            if rng.random() < missing_rate
            else round(rng.gauss(mean, stddev), 1)
        )

    # The first timestamp falls in New York's daylight saving time (DST) gap.
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 3, 31, 23, 59, 59, 999999),
        datetime(2024, 4, 1),
        None,
    ]
    return {
        "patient_id": rng.choice([None, 1, 1, 2**40, rng.randrange(50)]),
        "clinic_id": rng.choice([None, 7, 7, 7, 10, 2**35, rng.randrange(100, 130)]),
        "admitted_at": rng.choice(times),
        "age": sample_value(50, 15, 0.1),
        "gender": rng.choice(
            ["Male", "Male", "Female", "Female", "Male ", "female", "", None]
        ),
        "medical_condition": rng.choice(CONDITIONS),
        "glucose": sample_value(100, rng.choice([10, 10, 10, 80]), 0.1),
        "blood_pressure": sample_value(130, 20, 0.1),
        "bmi": sample_value(27, 5),
        "oxygen_saturation": 97.1,
        "length_of_stay": rng.choice([1, 2, 2, 3, 3, 4, 5, 8, 90, None]),
        "cholesterol": sample_value(200, rng.choice([20, 20, 20, 200])),
        "triglycerides": sample_value(150, rng.choice([40] * 20 + [500, 1e4, 1e9])),
        "hba1c": sample_value(6, 1),
        "smoking": rng.choice([0, 0, 0, 0, 0, 1]),
        "alcohol": rng.choice([0, 1] * 10 + [None]),
        "physical_activity": rng.choice([0.0, -0.0, sample_value(2, 3)]),
        "diet_score": sample_value(4, 3),
        "family_history": 1,
        "stress_level": sample_value(5, 1),
        "sleep_hours": sample_value(7, 1),
        "random_notes": rng.choice(NOTES),
        "noise_col": rng.gauss(0, 60),
    }


def _make_patients(rng: random.Random) -> list[dict]:
    visits = [_make_visit(rng) for _ in range(200)]
    visits += (
        [visits[0]] * 100
        + visits[1:6]
        + [visit | {"noise_col": 1.0} for visit in visits[6:9]]
    )
    visits += [visits[10] | {"age": missing} for missing in MISSING_VALUES] + [
        {"clinic_id": 5}
    ] * 2
    rng.shuffle(visits)
    row_ids = sorted([-5, 2**62, *rng.sample(range(2**33), len(visits))])
    return [
        visit | {"row_id": row_id} for row_id, visit in zip(row_ids, [{}, *visits, {}])
    ]


def _make_arrivals(rng: random.Random) -> list[dict]:
    arrivals = [
        _make_visit(rng)
        | {
            "arrival_id": 2**34 + 3 * i,
            "sent_at": datetime(2025, 1, 1) + timedelta(days=rng.randrange(5)),
        }
        | {
            "gender": rng.choice(["Male", "Female", "F", None]),
            "sleep_hours": math.nan,
            "alcohol": None,
        }
        for i in range(80)
    ]
    return arrivals + arrivals[:5] + [arrivals[7]] * 40


def _make_csv_line(**overrides: str) -> str:
    defaults = {"gender": "Male", "medical_condition": "Healthy", "random_notes": "ok"}
    return ",".join(
        (defaults | overrides).get(field.name, "1") for field in RECORD_LAYOUT
    )


def _make_intake_lines() -> list[dict]:
    numeric_cases = [
        " 41.5 ",
        "+7",
        "1.2e2",
        "3.0",
        "2.5",
        ".5",
        "5.",
        "inf",
        "1e999",
        "0x10",
        "1d",
        "-",
    ]
    numeric_cases += ['"12,5"', '"NA"']
    id_cases = [
        "9223372036854775807",
        "9223372036854775808",
        "9007199254740993.0",
        "-0",
    ]
    note_cases = [
        '"a, ""b"", c"',
        "back\\slash\\",
        '"ends in \\"',
        " NA",
        '""',
        '""""',
        "  ",
        "ünï",
        "#tag",
    ]
    csv_lines = [
        *(_make_csv_line(age=text, length_of_stay=text) for text in numeric_cases),
        *(_make_csv_line(record_id=text) for text in id_cases),
        *(_make_csv_line(random_notes=text) for text in note_cases),
        *(
            _make_csv_line(medical_condition=text)
            for text in ("", "None", '"n/a"', "none")
        ),
        *(
            "",
            "   ",
            "," * 20,
            "," * 19,
            _make_csv_line() + ",",
            _make_csv_line()[:30],
            '1,"open',
            HEADER,
            "#" + _make_csv_line(),
        ),
        _make_csv_line(noise_col='"cut off'),
    ]
    json_records = [
        {},
        {
            "Age": " 41.5 ",
            "LengthOfStay": 3.0,
            "Smoking": "1",
            "Gender": "",
            "Medical Condition": "NA",
            "extra": [1],
        },
        {
            "Age": True,
            "age": 3,
            "LengthOfStay": 2.5,
            "BMI": [1],
            "Glucose": {"a": 1},
            "Gender": 5,
            "HbA1c": "inf",
        },
        {"record_id": 2**63 - 1, "Medical Condition": None, "noise_col": 1e-7},
        {"random_notes": 'ü "q" \\ \n \U0001f600'},
        {"Medical Condition": 4, "random_notes": ["a"]},
    ]
    malformed = [
        "",
        "  ",
        "[]",
        '[{"Age": 1}]',
        "5",
        "null",
        '{"Age": 1',
        '{"Age": 1} x',
        '{"Age": 1}{"Age": 2}',
        "{},{}",
        "{'Age': 1}",
    ]
    files = {
        "a.csv": [HEADER, *csv_lines],
        "whole numbers+%41.csv": [
            HEADER,
            _make_csv_line(),
            _make_csv_line(age=" 2 ", bmi="NULL", hba1c="-inf"),
        ],
        "Ünï/sub:[1]*.csv": ["short,,header", _make_csv_line(), _make_csv_line()],
        "_empty first line.csv": ["", _make_csv_line()],
        f"{'данные_дня' * 10}.csv": [HEADER, _make_csv_line()],
        f"{'данные_дня' * 10}.json": ['{"Age": 7}'],
        "only header.csv": [HEADER],
        "b.json": [*map(json.dumps, json_records), ' {"Age": 2} ', *malformed],
        "blank.json": [""],
        "c.CSV": [HEADER, _make_csv_line()],
        "d.dat": [_make_csv_line()],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    lines += [
        ("lost header.csv", line_no, _make_csv_line()) for line_no in (2, 40, 2**33)
    ]
    return [dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines]


def _make_visit_notes(rng: random.Random, row_ids: list[int]) -> list[dict]:
    times = [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 10:00:60",
        " 2024-01-01 10:00:00",
        "2024-1-1 1:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "1582-10-10 00:00:00",
        "0000-01-01 00:00:00",
        "",
        "now",
        None,
    ]
    raw_bmi = [
        "18.49",
        "18.5",
        "25",
        "30",
        "35",
        "4e1",
        " 22.0 ",
        "-3",
        "22,5",
        "22 kg",
        "inf",
        "NaN",
        "1e999",
        "22f",
        "22\n",
        "",
        None,
    ]
    words = [
        "Été",
        "été",
        "a",
        "x_1",
        "42",
        "été",
        "ΤΑΜΟ",
        "アヌ",
        "\U0001f600",
        "co-op",
        "\t",
        "\n",
        "aa",
        "AA",
    ]
    texts = [None, "", " ", "a b", "aa " * 3000 + "last"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 9))) for _ in range(55)]
    return [
        {
            "note_id": 2**33 + i,
            "row_id": rng.choice(
                [None, 12345, row_ids[3], rng.choice(row_ids), rng.choice(row_ids)]
            ),
            "written_at": times[i % len(times)],
            "bmi_text": raw_bmi[i % len(raw_bmi)],
            "note_text": text,
        }
        for i, text in enumerate(texts)
    ]


def _make_holdout_predictions(rng: random.Random, row_ids: list[int]) -> list[dict]:
    rows = []
    for study_id, holdout_ids in (
        (1, row_ids),
        (2**33, row_ids[:12]),
        (3, [12345, row_ids[0]]),
    ):
        predictions = [
            rng.choice(["Healthy", "Diabetes", "Unheard of"]) for _ in holdout_ids
        ]
        for model, tuning, day in (
            ("svm", "default", 2),
            ("svm", "adaptive", 2),
            ("boosted_trees", "default", 3),
        ):
            key = {
                "study_id": study_id,
                "model": model,
                "tuning": tuning,
                "trained_at": datetime(2025, 1, day),
            }
            rows += [
                key | {"row_id": row_id, "predicted": label}
                for row_id, label in zip(holdout_ids, predictions)
            ]
    return rows + rows[::9]


def _make_result_history(rng: random.Random) -> list[dict]:
    rows = [
        {
            "study_id": study_id,
            "recorded_at": datetime(2024, 3, 10, 2, 30, 0, 5),
            "tuning": tuning,
            "model": model,
        }
        | {"accuracy": rng.random(), "f1_score": rng.choice([None, rng.random()])}
        for study_id in (1, 9)
        for tuning in ("default", "Default", "", "tuning")
        for model in ("svm", " svm", 'a,"b"\nc', "NA")
    ]
    return rows + rows[:6]


def _make_search_trials(rng: random.Random) -> list[dict]:
    searches = {
        (1, "svm"): [0.5, 0.9, 0.9, None],
        (1, "SVM"): MISSING_VALUES,
        (2, "svm"): [-0.1, None, 0.0],
    }
    searches[3, "svm"] = [0.0, None]
    rows = [
        {
            "study_id": study_id,
            "model": model,
            "trial_no": trial_no,
            "cv_accuracy": score,
        }
        | {"params": json.dumps({"c": rng.random(), "kernel": "rbf"})}
        for (study_id, model), scores in searches.items()
        for trial_no, score in enumerate(scores)
    ]
    return rows + rows[::3]


def _make_model_trees(rng: random.Random) -> list[dict]:
    """Build unbalanced trees with repeated splits on the same feature along a path, plus a single-leaf tree."""
    thresholds = {"age": (40, 50, 60), "glucose": (95, 105), "length_of_stay": (2, 3)}
    thresholds |= {"sleep_hours": (7,), "diet_score": (0, 4)}
    assert set(thresholds) < set(NUMERIC_FEATURES)

    def build_tree(max_depth: int) -> list[dict]:
        nodes = [{"cover": 10_000, "depth": 0}]
        for node in nodes:
            if (
                node["depth"] == max_depth
                or node["cover"] < 2
                or (node["depth"] and rng.random() < 0.2)
            ):
                node["leaf_value"] = rng.gauss(0, 1)
                continue
            feature, left_cover, child_idx = (
                rng.choice(list(thresholds)),
                rng.randrange(1, node["cover"]),
                len(nodes),
            )
            node |= {
                "feature": feature,
                "threshold": rng.choice(thresholds[feature]),
                "gain": rng.random() + 0.1,
            }
            node |= {
                "if_below": child_idx + 1,
                "if_not_below": child_idx,
                "if_missing": child_idx + rng.randrange(2),
            }
            nodes += [
                {"cover": cover, "depth": node["depth"] + 1}
                for cover in (left_cover, node["cover"] - left_cover)
            ]
        return nodes

    specs = [
        ("Healthy", 5),
        ("Healthy", 2),
        ("Diabetes", 4),
        ("Diabetes", 0),
        ("Ästhma", 1),
    ]
    return [
        {"tree_id": 10 * i, "class_name": name, "nodes": build_tree(depth)}
        for i, (name, depth) in enumerate(specs)
    ]
