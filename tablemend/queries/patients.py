"""Schemas, cleaning configuration and loaders for the patient tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablemend.functions.columns import ROW_ID, select_columns, require_columns
from tablemend.jobs.cleaning import Cleaning
from tablemend.jobs.spec import TableSpec
from tablemend.models.classifier import Classifier
from tablemend.models.tree_table import load_tree_table
from tablemend.sources.deliveries import Field
from tablemend.sources.storage import new_shared_path

# Input record fields in CSV order: source header, table column name, data type.
RECORD_LAYOUT = (
    Field("record_id", "record_id", "bigint"),
    Field("Age", "age", "double"),
    Field("Gender", "gender", "string"),
    Field("Medical Condition", "medical_condition", "string"),
    Field("Glucose", "glucose", "double"),
    Field("Blood Pressure", "blood_pressure", "double"),
    Field("BMI", "bmi", "double"),
    Field("Oxygen Saturation", "oxygen_saturation", "double"),
    Field("LengthOfStay", "length_of_stay", "bigint"),
    Field("Cholesterol", "cholesterol", "double"),
    Field("Triglycerides", "triglycerides", "double"),
    Field("HbA1c", "hba1c", "double"),
    Field("Smoking", "smoking", "bigint"),
    Field("Alcohol", "alcohol", "bigint"),
    Field("Physical Activity", "physical_activity", "double"),
    Field("Diet Score", "diet_score", "double"),
    Field("Family History", "family_history", "bigint"),
    Field("Stress Level", "stress_level", "double"),
    Field("Sleep Hours", "sleep_hours", "double"),
    Field("random_notes", "random_notes", "string"),
    Field("noise_col", "noise_col", "double"),
)

# Approximately normal measures are standardised; skewed ones are min-max scaled.
_GAUSSIAN_COLUMNS = (
    "bmi",
    "oxygen_saturation",
    "cholesterol",
    "triglycerides",
    "stress_level",
    "sleep_hours",
)
_SKEWED_COLUMNS = (
    "age",
    "glucose",
    "blood_pressure",
    "length_of_stay",
    "hba1c",
    "physical_activity",
    "diet_score",
)

PATIENTS = TableSpec(
    columns=tuple(field.name for field in RECORD_LAYOUT[1:]),
    target="medical_condition",
    noise=("random_notes", "noise_col"),
    categorical=("gender", "smoking", "alcohol", "family_history"),
    watched=(
        "glucose",
        "blood_pressure",
        "oxygen_saturation",
        "cholesterol",
        "triglycerides",
        "hba1c",
    ),
    non_negative=("triglycerides", "physical_activity", "diet_score", "stress_level"),
    fills={
        "age": "median",
        "gender": "random",
        "glucose": "median",
        "blood_pressure": "median",
    },
    scaling=dict.fromkeys(_GAUSSIAN_COLUMNS, "standard")
    | dict.fromkeys(_SKEWED_COLUMNS, "minmax"),
)

NUMERIC_COLUMNS = tuple(
    field.name for field in RECORD_LAYOUT[1:] if field.data_type != "string"
)
NUMERIC_FEATURES = tuple(name for name in NUMERIC_COLUMNS if name in PATIENTS.features)
TEXT_COLUMNS = tuple(name for name in PATIENTS.columns if name not in NUMERIC_COLUMNS)
BINARY_COLUMNS = ("smoking", "alcohol", "family_history")
OFTEN_MISSING_COLUMNS = (*PATIENTS.fills, PATIENTS.target)
CLEANED_COLUMNS = (ROW_ID, *PATIENTS.kept_columns)

_FIELD_DDL = {
    field.name: f"{field.name} {field.data_type}" for field in RECORD_LAYOUT[1:]
}
_VISIT_DDL = "patient_id bigint, clinic_id bigint, admitted_at timestamp_ntz"
_UNLABELLED_DDL = ", ".join(
    ddl for name, ddl in _FIELD_DDL.items() if name != PATIENTS.target
)
_NODE_DDL = """feature string, threshold double, if_below int, if_not_below int, if_missing int, cover bigint, gain double,
           leaf_value double"""

SCHEMAS = {
    "patients": f"row_id bigint, {_VISIT_DDL}, {', '.join(_FIELD_DDL.values())}",
    "arrivals": f"arrival_id bigint, {_VISIT_DDL}, sent_at timestamp_ntz, {_UNLABELLED_DDL}",
    "intake_lines": "file_name string, line_no bigint, line_text string",
    "visit_notes": "note_id bigint, row_id bigint, written_at string, bmi_text string, note_text string",
    "holdout_predictions": (
        "study_id bigint, model string, tuning string, trained_at timestamp_ntz, row_id bigint, predicted string"
    ),
    "result_history": (
        "study_id bigint, recorded_at timestamp_ntz, tuning string, model string, accuracy double, f1_score double"
    ),
    "search_trials": "study_id bigint, model string, trial_no int, params string, cv_accuracy double",
    "model_trees": f"tree_id bigint, class_name string, nodes array<struct<{_NODE_DDL}>>",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a raw table from ``data_dir``, preserving NaN and infinite values.

    Columns are validated after the read, because reading with the schema would silently fill a missing one with nulls.
    """
    raw_df = spark.read.parquet(table_path(data_dir, table_name))
    return select_columns(
        raw_df, require_columns(raw_df, StructType.fromDDL(SCHEMAS[table_name]).names)
    )


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all submitted visits, including their IDs and admission time."""
    return load(spark, data_dir, "patients")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all submitted visits, selecting only ``row_id`` and the record columns."""
    return select_columns(load_patients(spark, data_dir), [ROW_ID, *PATIENTS.columns])


def filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(f"{PATIENTS.target} IS NOT NULL")


def filter_unlabelled(df: DataFrame) -> DataFrame:
    return df.filter(f"{PATIENTS.target} IS NULL")


def build_cleaning_pipeline(spark: SparkSession, data_dir: str) -> Cleaning:
    return Cleaning(load_patients(spark, data_dir), PATIENTS)


def load_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new visits, deduplicated by ``arrival_id``."""
    return load(spark, data_dir, "arrivals").dropDuplicates(["arrival_id"])


def load_stored_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the boosted tree model saved by an earlier run. It expects unscaled numeric features."""
    return load_tree_table(load(spark, data_dir, "model_trees"), NUMERIC_FEATURES)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_shared_path(spark, "output")
