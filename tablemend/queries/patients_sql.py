"""Shared fragments for the DuckDB reference SQL. Each table is expected as a view of the same name."""

from __future__ import annotations

from collections.abc import Iterable

from tablemend.queries.patients import NUMERIC_FEATURES, PATIENTS, RECORD_LAYOUT


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def numbers(source: str, names: Iterable[str], keep: str = "") -> str:
    """Build SQL that unpivots the named columns into numeric ``(column_name, value)`` rows, dropping nulls.

    The ``keep`` columns come first in each row.
    """
    select_prefix = keep and f"{keep}, "
    return f"""(SELECT * FROM (
        SELECT {select_prefix}unnest([{format_each("'{0}'", names)}]) AS column_name, unnest([{format_each("{0}::DOUBLE", names)}]) AS value
        FROM {source}) WHERE value IS NOT NULL)"""


def texts(source: str, names: Iterable[str], keep: str = "") -> str:
    """Build SQL that unpivots the named columns into string ``(column_name, value)`` rows, including nulls.

    The ``keep`` columns come first in each row.
    """
    select_prefix = keep and f"{keep}, "
    return f"""(
        SELECT {select_prefix}unnest([{format_each("'{0}'", names)}]) AS column_name, unnest([{format_each("{0}::VARCHAR", names)}]) AS value
        FROM {source})"""


def column_names_table(names: Iterable[str]) -> str:
    """Build a subquery with one ``column_name`` row per name."""
    return f"""(SELECT unnest([{format_each("'{0}'", names)}]) AS column_name)"""


def parse_decimal(text_expr: str) -> str:
    """Build SQL that parses a decimal string as a double, returning null if it is invalid or non-finite."""
    double_expr = f"try_cast(trim({text_expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, {DECIMAL_PATTERN}) AND isfinite({double_expr}) THEN {double_expr} END"


def tree_scores(source: str, key: str) -> str:
    """Build SQL that traverses the stored trees to score each row.

    The result has ``score``, ``probability`` and ``is_predicted`` for each row and class.
    """
    feature_expr = f"""CASE node.feature {format_each("WHEN '{0}' THEN scored.{0}::DOUBLE", NUMERIC_FEATURES, " ")} END"""
    return f"""(
        WITH RECURSIVE scored AS MATERIALIZED (SELECT * FROM {source}),
        nodes AS (SELECT tree_id, class_name, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes) AS node
                  FROM model_trees),
        walk AS (
            SELECT {key}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS place FROM scored
            UNION ALL
            SELECT {key}, tree_id, CASE WHEN {feature_expr} IS NULL THEN node.if_missing
                                        WHEN {feature_expr} < node.threshold THEN node.if_below ELSE node.if_not_below END
            FROM walk JOIN nodes USING (tree_id, place) JOIN scored USING ({key}) WHERE node.feature IS NOT NULL),
        scores AS (SELECT {key}, class_name, sum(node.leaf_value ORDER BY tree_id) AS score
                   FROM walk JOIN nodes USING (tree_id, place) GROUP BY ALL)
        SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY {key}) AS probability,
               row_number() OVER (PARTITION BY {key} ORDER BY score DESC, class_name) = 1 AS is_predicted
        FROM scores)"""


DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_DOUBLE_COLUMNS = [field.name for field in RECORD_LAYOUT if field.data_type == "double"]
_FINITE_OR_NULL = format_each(
    "CASE WHEN isfinite({0}) THEN {0} END AS {0}", _DOUBLE_COLUMNS
)

RECORD_COLUMNS = ", ".join(PATIENTS.columns)
VISITS = f"(SELECT * REPLACE ({_FINITE_OR_NULL}) FROM patients)"
RECORDS = f"(SELECT row_id, {RECORD_COLUMNS} FROM {VISITS})"
RAW_ARRIVALS = f"(SELECT * REPLACE ({_FINITE_OR_NULL}) FROM arrivals)"
ARRIVALS = f"(SELECT DISTINCT * FROM {RAW_ARRIVALS})"

N_MISSING = f"""({format_each("({0} IS NULL)::INT", PATIENTS.columns, " + ")})"""
IS_NEGATIVE = (
    f"""coalesce({format_each("{0} < 0", PATIENTS.non_negative, " OR ")}, false)"""
)

_ABS_REPLACEMENTS = format_each("abs({0}) AS {0}", PATIENTS.non_negative)
_DEDUPLICATED_RECORDS = f"""(
    SELECT * EXCLUDE (random_notes, noise_col) REPLACE ({_ABS_REPLACEMENTS})
    FROM (SELECT min(row_id) AS row_id, {RECORD_COLUMNS} FROM {VISITS} GROUP BY ALL))"""
_MEDIAN_FILLS = format_each(
    f"coalesce({{0}}, (SELECT median({{0}}) FROM {_DEDUPLICATED_RECORDS})) AS {{0}}",
    PATIENTS.filled_by("median"),
)

# The cleaned table without random imputation, so missing genders remain null.
CLEANED_WITHOUT_RANDOM_FILL = (
    f"(SELECT * REPLACE ({_MEDIAN_FILLS}) FROM {_DEDUPLICATED_RECORDS})"
)
REPAIRED_ARRIVALS = (
    f"(SELECT * REPLACE ({_ABS_REPLACEMENTS}, {_MEDIAN_FILLS}) FROM {ARRIVALS})"
)
