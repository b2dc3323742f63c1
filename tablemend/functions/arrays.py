"""Expressions on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_sorted_right(sorted_array: Column, max_size: int, key: Column) -> Column:
    """Count the elements <= ``key`` by binary search of an ascending array with at most ``max_size`` elements."""
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_size, 1).bit_length()))
    )

    def advance(position: Column, stride: Column) -> Column:
        probe = position + stride
        return F.when(F.try_element_at(sorted_array, probe) <= key, probe).otherwise(
            position
        )

    return F.aggregate(F.expr(f"array({strides})"), F.lit(0), advance)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
