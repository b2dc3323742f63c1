"""Single-pass value counts across columns of mixed types, and weighted sampling from those counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablemend.functions.arrays import search_sorted_right
from tablemend.functions.columns import ROW_ID, as_list, column, select_columns, quoted
from tablemend.functions.parsing import PRECISE_TIMESTAMP_OPTIONS
from tablemend.plans.lookup import as_sorted_literal, estimate_row_bytes
from tablemend.plans.ordering import with_running_totals
from tablemend.sources.storage import checkpoint

# Value counts up to this size are embedded in the query plan as literals, so sampling needs no shuffle.
LITERAL_BYTES = 4 << 20
# Larger value counts are split into pages of this many observations and joined to the rows with nulls.
PAGE_ROWS = 256
_RANKS_PER_PAGE = 4_096


class ValueCounts:
    """Value counts, held in ``rows`` as one ``(column_no, *slots, n)`` row per column and distinct non-null value.

    There is one slot column per data type, so each value keeps its original type and sort order.
    """

    def __init__(self, df: DataFrame, names: Sequence[str]) -> None:
        dtypes = dict(df.dtypes)
        distinct_types = list(dict.fromkeys(dtypes[name] for name in names))
        self.slots = [f"slot_{index}" for index in range(len(distinct_types))]
        self.slot_of = {
            name: self.slots[distinct_types.index(dtypes[name])] for name in names
        }

        def build_stack_row(index: int, name: str) -> str:
            return ", ".join(
                [
                    str(index),
                    *(
                        quoted(name) if dtype == dtypes[name] else "NULL"
                        for dtype in distinct_types
                    ),
                ]
            )

        stack_args = ", ".join(
            build_stack_row(index, name) for index, name in enumerate(names)
        )
        stacked_df = df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (column_no, {', '.join(self.slots)})"
        )
        non_null_df = stacked_df.filter(
            " OR ".join(f"{slot} IS NOT NULL" for slot in self.slots)
        )
        self.rows = non_null_df.groupBy("column_no", *self.slots).agg(
            F.count("*").alias("n")
        )


def compute_modes(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return each column's mode as a literal. Ties resolve to the smallest value; all-null columns yield null."""
    counts = ValueCounts(df, names)
    modes_df = counts.rows.groupBy("column_no").agg(
        F.min(F.struct(-F.col("n"), *counts.slots)).alias("best")
    )
    mode_exprs = [
        F.expr(
            f"max(IF(column_no = {index}, best.{counts.slot_of[name]}, NULL)) AS mode_{index}"
        )
        for index, name in enumerate(names)
    ]
    row = as_sorted_literal(modes_df.agg(*mode_exprs))[0]
    return {name: row[f"mode_{index}"] for index, name in enumerate(names)}


def fill_with_random_samples(
    df: DataFrame, names: Sequence[str], seed: int
) -> DataFrame:
    """Fill each null with an observed value whose rank is chosen by hashing the seed, column name and ``row_id``."""
    counts = ValueCounts(df, names)
    counts_df = checkpoint(counts.rows)
    totals = (
        counts_df.groupBy("column_no")
        .agg(F.sum("n"), F.sum(estimate_row_bytes(counts_df)).alias("n_bytes"))
        .collect()
    )
    ranks = {
        index: F.pmod(
            F.xxhash64(F.lit(f"{seed}:{names[index]}"), ROW_ID), F.lit(n_observed)
        )
        for index, n_observed, _ in sorted(totals)
    }
    slots = {index: counts.slot_of[names[index]] for index in ranks}

    if sum(row.n_bytes for row in totals) <= LITERAL_BYTES:
        running_window = Window.partitionBy("column_no").orderBy(*counts.slots)
        joined_df, samples = df, _sample_from_literal(
            counts_df.withColumn("n_through", F.sum("n").over(running_window)),
            slots,
            ranks,
        )
    else:
        cumulative_df = checkpoint(
            with_running_totals(counts_df, ["n"], counts.slots, ["column_no"])
        )
        joined_df, samples = df, {index: F.col(f"_drawn_{index}") for index in ranks}
        for index, rank in ranks.items():
            missing_df = df.filter(column(names[index]).isNull())
            observed_df = cumulative_df.filter(
                F.col("column_no") == index
            ).withColumnRenamed(slots[index], "value")
            joined_df = joined_df.join(
                _sample_from_pages(missing_df, observed_df, rank, f"_drawn_{index}"),
                ROW_ID,
                "left",
            )
    fill_exprs = {
        names[index]: F.coalesce(column(names[index]), value)
        for index, value in samples.items()
    }
    return select_columns(joined_df.withColumns(fill_exprs), df.columns)


def _sample_from_literal(
    cumulative_df: DataFrame, slots: Mapping[int, str], ranks: Mapping[int, Column]
) -> dict[int, Column]:
    """Look up sampled ranks in array literals of each column's values and cumulative counts."""
    fields = as_list(["n_through", *slots.values()])
    sorted_entries = F.sort_array(F.collect_list(F.struct(*fields)))
    json_arrays = [
        F.to_json(sorted_entries[name], PRECISE_TIMESTAMP_OPTIONS).alias(name)
        for name in fields
    ]
    samples = {}
    for row in (
        cumulative_df.groupBy("column_no")
        .agg(F.count("*").alias("size"), *json_arrays)
        .collect()
    ):
        cumulative_counts, values = (
            F.from_json(
                F.lit(row[name]),
                ArrayType(cumulative_df.schema[name].dataType),
                PRECISE_TIMESTAMP_OPTIONS,
            )
            for name in ("n_through", slots[row.column_no])
        )
        samples[row.column_no] = F.get(
            values,
            search_sorted_right(cumulative_counts, row.size, ranks[row.column_no]),
        )
    return samples


def _sample_from_pages(
    missing_df: DataFrame, observed_df: DataFrame, rank: Column, output_col: str
) -> DataFrame:
    """Look up sampled ranks by joining on page number. Frequent values span many pages, which avoids join skew."""
    # Explode pages in two steps with a shuffle in between, because one value may span billions of pages.
    pages_df = (
        observed_df.withColumn("last_page", F.expr(f"(n_through - 1) DIV {PAGE_ROWS}"))
        .withColumn(
            "start",
            F.expr(
                f"explode(sequence((n_through - n) DIV {PAGE_ROWS}, last_page, {_RANKS_PER_PAGE}))"
            ),
        )
        .repartition("start")
        .withColumn(
            "page",
            F.expr(
                f"explode(sequence(start, least(start + {_RANKS_PER_PAGE} - 1, last_page)))"
            ),
        )
        .groupBy("page")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_through", "value"))).alias("donors")
        )
        .selectExpr("page", "donors.n_through AS ends", "donors.value AS choices")
    )
    ranks_df = missing_df.select(ROW_ID, rank.alias("rank")).withColumn(
        "page", F.expr(f"rank DIV {PAGE_ROWS}")
    )
    sampled_value = F.get(
        "choices", search_sorted_right(F.col("ends"), PAGE_ROWS, F.col("rank"))
    )
    return ranks_df.join(pages_df, "page").select(
        ROW_ID, sampled_value.alias(output_col)
    )
