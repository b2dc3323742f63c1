"""TF-IDF features over the full vocabulary, using raw term counts, smoothed IDF and L2 normalisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    column,
    select_columns,
    quoted,
    require_columns,
    require_distinct_names,
)
from tablemend.functions.text import terms
from tablemend.operators.encoding import MAX_WIDE_COLUMNS
from tablemend.plans.lookup import lookup_join
from tablemend.plans.spreading import spread_if_narrow
from tablemend.session import get_shuffle_partition_count
from tablemend.sources import storage, versions

_SCHEMA = "term string, doc_count bigint, idf double"


@dataclass(frozen=True)
class Vocabulary:
    """A fitted TF-IDF vocabulary.

    ``entries`` has one row per ``term`` with its ``doc_count`` and ``idf``, which is ``ln((1+n) / (1+doc_count)) + 1``.
    """

    entries: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, text_col: str) -> Vocabulary:
        """Fit a vocabulary on ``text_col``. Every row counts as a document, even if it has no terms."""
        documents_df = spread_if_narrow(
            select_columns(df, require_columns(df, text_col))
        )
        terms_df = documents_df.select(
            F.explode_outer(F.array_distinct(terms(column(text_col)))).alias("term")
        )
        doc_counts_df = (
            terms_df.filter("term IS NOT NULL")
            .groupBy("term")
            .agg(F.count("*").alias("doc_count"))
        )
        idf = F.log((1 + df.count()) / (1 + F.col("doc_count"))) + 1
        return cls(storage.checkpoint(doc_counts_df.withColumn("idf", idf)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load the latest version of the vocabulary saved at ``path``."""
        return cls(
            spark.read.schema(_SCHEMA).parquet(
                versions.resolve_current_folder(spark, path)
            )
        )

    def save(self, path: str) -> None:
        """Save the vocabulary as a new version at ``path``."""
        with versions.new_version(self.entries.sparkSession, path) as version_dir:
            self.entries.write.parquet(version_dir)

    def weights(self, df: DataFrame, text_col: str, key_col: str = ROW_ID) -> DataFrame:
        """Compute one TF-IDF weight per document and term, ignoring out-of-vocabulary terms.

        ``key_col`` must uniquely identify each document.
        """
        require_columns(df, [text_col, key_col])
        # Repartition by key before tokenising so the term counts and the L2 norms share one shuffle.
        documents_df = df.select(quoted(key_col), quoted(text_col)).repartition(
            get_shuffle_partition_count(df.sparkSession), quoted(key_col)
        )
        terms_df = documents_df.select(
            quoted(key_col), F.explode_outer(terms(column(text_col))).alias("term")
        )
        term_counts_df = terms_df.groupBy(quoted(key_col), "term").agg(
            F.count("*").alias("term_count")
        )
        tfidf = F.col("term_count") * F.col("idf")
        l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(quoted(key_col))))
        matched_df = lookup_join(term_counts_df, self.entries, ["term"], "inner")
        return matched_df.select(
            quoted(key_col),
            "term",
            "term_count",
            "doc_count",
            (tfidf / l2_norm).alias("weight"),
        )

    def sparse_column(
        self, df: DataFrame, text_col: str, key_col: str = ROW_ID
    ) -> DataFrame:
        """Add ``<text_col>_tfidf``, a term-to-weight map that is empty for documents with no vocabulary terms."""
        output_col = f"{text_col}_tfidf"
        term_weights = F.sort_array(F.collect_list(F.struct("term", "weight")))
        weight_maps_df = (
            self.weights(df, text_col, key_col)
            .groupBy(quoted(key_col))
            .agg(F.map_from_entries(term_weights).alias(output_col))
        )
        empty_map = F.create_map().cast("map<string, double>")
        return df.join(weight_maps_df, key_col, "left").select(
            *map(quoted, df.columns),
            F.coalesce(quoted(output_col), empty_map).alias(output_col),
        )

    def wide_columns(
        self, df: DataFrame, text_col: str, key_col: str = ROW_ID
    ) -> DataFrame:
        """Add one ``<text_col>_tfidf_<term>`` column per term. Only suitable for small vocabularies."""
        vocab_size = self.entries.count()
        if vocab_size > MAX_WIDE_COLUMNS:
            raise ValueError(
                f"{vocab_size} terms are too many for columns of their own; use weights or sparse_column"
            )
        sparse_col = f"{text_col}_tfidf"
        term_by_column = {
            f"{sparse_col}_{row.term}": row.term
            for row in sorted(self.entries.select("term").collect())
        }
        require_distinct_names([*df.columns, *term_by_column])
        weight_exprs = {
            name: F.coalesce(column(sparse_col)[term], F.lit(0.0))
            for name, term in term_by_column.items()
        }
        return (
            self.sparse_column(df, text_col, key_col)
            .withColumns(weight_exprs)
            .drop(sparse_col)
        )
