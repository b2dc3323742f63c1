"""Feature engineering queries for visits and visit notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions import text
from tablemend.functions.columns import ROW_ID
from tablemend.jobs.cleaning import Preparation, prepare_halves
from tablemend.operators.derived import (
    add_calendar_features,
    add_weight_class,
    coerce_numeric,
)
from tablemend.operators.encoding import Codebook
from tablemend.operators.scaling import scale
from tablemend.operators.tfidf import Vocabulary
from tablemend.plans.lookup import lookup_join
from tablemend.queries.patients import (
    NUMERIC_FEATURES,
    PATIENTS,
    BINARY_COLUMNS,
    load_arrivals,
    build_cleaning_pipeline,
    filter_labelled,
    load,
    resolve_output_dir,
    load_patients,
    records,
)
from tablemend.sources.storage import stage


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each numeric record column to mean 0 and standard deviation 1."""
    return scale(records(spark, data_dir), method="standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each numeric record column to the range [0, 1]."""
    return scale(records(spark, data_dir), method="minmax")


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale the cleaned table and encode gender and the label.

    Also publishes the labelled and unlabelled splits and the fitted preprocessing state.
    """
    pipeline = build_cleaning_pipeline(spark, data_dir)
    preprocessor = prepare_halves(pipeline, resolve_output_dir(spark, output))
    return preprocessor.codebook.encode(
        preprocessor.scaler.transform(pipeline.rows)
    ).selectExpr(
        ROW_ID,
        f"IF({PATIENTS.target} IS NULL, 'unlabelled', 'labelled') AS half",
        *PATIENTS.kept_columns,
        "int(gender_code) AS gender_code",
        f"int({PATIENTS.target}_code) AS label_code",
    )


def apply_fitted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess new arrivals with the saved medians, scaler and encodings fitted on the patient table."""
    path = f"{resolve_output_dir(spark, output)}/preparation"
    Preparation.fit(build_cleaning_pipeline(spark, data_dir)).save(spark, path)
    prepared_df = Preparation.load(spark, path).apply(load_arrivals(spark, data_dir))
    return prepared_df.selectExpr(
        "arrival_id", "int(gender) AS gender_code", *NUMERIC_FEATURES
    )


def onehot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode gender, label and clinic in sparse form.

    Only non-zero entries are returned, so the result stays small regardless of the number of clinics.
    """
    patients_df = load_patients(spark, data_dir)
    codebook = Codebook.fit(patients_df, ["gender", PATIENTS.target, "clinic_id"])
    codebook.save(f"{resolve_output_dir(spark, output)}/indicators")
    return codebook.onehot_entries(patients_df)


def onehot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the binary columns of each visit, with an indicator column per value, including null."""
    patients_df = load_patients(spark, data_dir).select(ROW_ID, *BINARY_COLUMNS)
    return Codebook.fit(patients_df, BINARY_COLUMNS).onehot_columns(patients_df)


def label_encode_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return integer codes for label, clinic and note, with the values decoded from the published mapping."""
    columns = [PATIENTS.target, "clinic_id", "random_notes"]
    path = f"{resolve_output_dir(spark, output)}/codebook"
    patients_df = load_patients(spark, data_dir).select(ROW_ID, *columns)
    Codebook.fit(patients_df, columns).save(path)
    codebook = Codebook.load(spark, path)
    decoded_df = codebook.decode(codebook.encode(patients_df).drop(*columns))
    return decoded_df.select(
        ROW_ID,
        *[name + suffix for name in columns for suffix in ("_code", "_original")],
    )


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code-to-condition mapping used to decode encoded results."""
    codebook = Codebook.fit(
        load_patients(spark, data_dir), PATIENTS.target, null_token=None
    )
    return codebook.mapping(PATIENTS.target).toDF("code", "label").orderBy("code")


def tfidf_notes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the TF-IDF weight of each term in each note, and publish the vocabulary."""
    notes_df = load(spark, data_dir, "visit_notes")
    vocabulary = Vocabulary.fit(notes_df, "note_text")
    vocabulary.save(f"{resolve_output_dir(spark, output)}/vocabulary")
    return vocabulary.weights(notes_df, "note_text", "note_id")


def tfidf_apply_fitted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on the notes of labelled visits, then compute TF-IDF weights for all other notes."""
    notes_df = load(spark, data_dir, "visit_notes").select(
        "note_id", ROW_ID, "note_text"
    )
    labelled_df = filter_labelled(load_patients(spark, data_dir)).selectExpr(
        ROW_ID, "true AS is_labelled"
    )
    flagged_df = stage(lookup_join(notes_df, labelled_df, [ROW_ID]), "notes")
    path = f"{resolve_output_dir(spark, output)}/vocabulary"
    Vocabulary.fit(flagged_df.filter("is_labelled"), "note_text").save(path)
    return Vocabulary.load(spark, path).weights(
        flagged_df.filter("is_labelled IS NULL"), "note_text", "note_id"
    )


def tfidf_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights of each visit's ``random_notes`` as a JSON object mapping term to weight."""
    notes_df = load_patients(spark, data_dir).select(ROW_ID, "random_notes")
    encoded_df = Vocabulary.fit(notes_df, "random_notes").sparse_column(
        notes_df, "random_notes"
    )
    return encoded_df.withColumn("random_notes_tfidf", F.to_json("random_notes_tfidf"))


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each note in characters."""
    return load(spark, data_dir, "visit_notes").select(
        "note_id", text.text_length(F.col("note_text")).alias("n_chars")
    )


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each note's free-text timestamp and extract calendar features. All are null if parsing fails."""
    timestamps_df = load(spark, data_dir, "visit_notes").selectExpr(
        "note_id", "written_at AS written"
    )
    return add_calendar_features(timestamps_df, "written").withColumnRenamed(
        "written", "written_time"
    )


def bmi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each note's free-text BMI and bin it into detailed and coarse weight classes."""
    bmi_df = coerce_numeric(
        load(spark, data_dir, "visit_notes").selectExpr("note_id", "bmi_text AS bmi"),
        "bmi",
    )
    binned_df = add_weight_class(
        add_weight_class(bmi_df, "bmi", "detailed_band"),
        "bmi",
        "coarse_band",
        detailed=False,
    )
    return binned_df.selectExpr(
        "note_id",
        "bmi",
        "detailed_band",
        "detailed_band_rank AS band_rank",
        "coarse_band",
    )
