"""Table configuration for jobs: column roles and cleaning strategies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablemend.functions.columns import ROW_ID, require_choice, require_columns
from tablemend.operators.duplicates import KEEP_CHOICES
from tablemend.operators.imputation import FILL_STRATEGIES
from tablemend.operators.negatives import NEGATIVE_STRATEGIES
from tablemend.operators.scaling import SCALING_METHODS
from tablemend.sources import storage
from tablemend.sources.files import read_materialized_table, with_string_target


@dataclass(frozen=True)
class TableSpec:
    """Column roles and cleaning settings. Unknown strategies or columns raise ``ValueError`` on construction.

    Attributes:
        columns: Record columns, which together form the deduplication key. Exclude IDs and entry timestamps.
        target: Label column, which may be missing in some rows.
        noise: Columns that are uninformative about the label and are dropped.
        categorical: Categorical features, including those stored as numbers. All other features are treated as numeric.
        watched: Numeric features to include in outlier reports.
        non_negative: Columns in which negative values are invalid.
        negative_strategy: Strategy for handling invalid negative values.
        keep: Which duplicate to keep when deduplicating.
        fills: Imputation strategy per column. Unlisted columns are not imputed.
        scaling: Scaling method per column.
        reading: Reader options passed to ``read_table``, such as ``row_id``, ``types`` or ``sep``.
    """

    columns: Sequence[str]
    target: str
    noise: Sequence[str] = ()
    categorical: Sequence[str] = ()
    watched: Sequence[str] = ()
    non_negative: Sequence[str] = ()
    negative_strategy: str = "abs"
    keep: str = "first"
    fills: Mapping[str, str] = field(default_factory=dict)
    scaling: Mapping[str, str] = field(default_factory=dict)
    reading: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_choice(
            "strategy for negative values", self.negative_strategy, NEGATIVE_STRATEGIES
        )
        require_choice("duplicate strategy", self.keep, KEEP_CHOICES)
        for strategy in self.fills.values():
            require_choice("strategy for gaps", strategy, FILL_STRATEGIES)
        for method in self.scaling.values():
            require_choice("scaling method", method, SCALING_METHODS)
        for name in (self.target, *self.noise):
            require_choice("column", name, self.columns)
        for name in (
            *self.categorical,
            *self.watched,
            *self.non_negative,
            *self.fills,
            *self.scaling,
        ):
            require_choice("feature", name, self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TableSpec:
        """Load a spec from a JSON file whose keys match this class's attributes."""
        return cls(**storage.read_document(spark, path))

    @property
    def kept_columns(self) -> list[str]:
        """The feature and target columns, in table order."""
        return [name for name in self.columns if name not in self.noise]

    @property
    def features(self) -> list[str]:
        return [name for name in self.kept_columns if name != self.target]

    @property
    def measures(self) -> list[str]:
        return [name for name in self.features if name not in self.categorical]

    def filled_by(self, strategy: str) -> list[str]:
        """Return the columns imputed with ``strategy``."""
        return [
            name
            for name, fill_strategy in self.fills.items()
            if fill_strategy == strategy
        ]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` with a ``row_id`` and validate its columns. CSV labels are read as strings."""
        df = read_materialized_table(
            spark, path, **with_string_target(self.reading, self.target)
        )
        require_columns(df, [ROW_ID, *self.columns])
        return df
