"""Binning of numeric values into ordered, labelled bands."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Labelled bins with edges at ``limits``. A value on an edge falls in the upper bin, and null maps to null."""

    limits: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.limits or len(self.labels) != len(self.limits) + 1:
            raise ValueError(
                "Bands need at least one limit, and one more label than limits"
            )
        if any(lower >= upper for lower, upper in pairwise(self.limits)):
            raise ValueError("Band limits must rise")

    def rank(self, value: Column) -> Column:
        """Return the zero-based bin index."""
        return sum((value >= limit).cast("int") for limit in self.limits)

    def label(self, value: Column) -> Column:
        """Return the bin label."""
        return F.get(F.lit(list(self.labels)), self.rank(value))


# The World Health Organization's adult weight classes by body mass index.
BMI_DETAILED = Bands(
    limits=(18.5, 25, 30, 35, 40),
    labels=(
        "Underweight",
        "Normal weight",
        "Overweight",
        "Obesity class I",
        "Obesity class II",
        "Obesity class III",
    ),
)
BMI_COARSE = Bands(
    limits=(18.5, 25, 30),
    labels=("Underweight", "Normal weight", "Overweight", "Obesity"),
)
