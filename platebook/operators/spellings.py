"""Normalise the distinct raw labels (spellings) of a source and map them to dimension keys.

Normalising text costs far more than a hash lookup, and raw labels have low cardinality. A load
therefore normalises each distinct value once and looks up each row's keys by its raw labels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from platebook.functions.labels import normalise_label
from platebook.operators.frames import fits_broadcast
from platebook.operators.lookup import join_lookup
from platebook.operators.summaries import sum_by, sum_by_grouping_sets
from platebook.runtime.concurrency import map_concurrently
from platebook.runtime.scratch import materialise
from platebook.schema import LABEL_DIMENSIONS, UNKNOWN, Dimension


@dataclass(frozen=True)
class KeyedSpellings:
    """Raw `rows` and, per dimension, a lookup table of raw label, key and `registration_count`.

    The key is null where the raw label matches no dimension member.
    """

    rows: DataFrame
    keys: Mapping[Dimension, DataFrame]

    def keyed_rows(self) -> DataFrame:
        """Return all rows with their labels replaced by surrogate keys."""
        df, needs_materialise = self.rows, False
        for dimension in sorted(
            self.keys, key=lambda dim: not fits_broadcast(self.keys[dim])
        ):
            raw_columns = _raw_column_names(dimension)
            lookup_df = self.keys[dimension]
            # A lookup too large to broadcast scans its input twice; materialise so that the
            # scans do not multiply across lookups.
            df = materialise(df, "lookup") if needs_materialise else df
            df = join_lookup(df, lookup_df, raw_columns, use="registration_count").drop(
                *raw_columns
            )
            needs_materialise = not fits_broadcast(lookup_df)
        return df

    def rolled_up(self) -> DataFrame:
        """Aggregate `keyed_rows` by `date_reg` and keys, so that only integers are shuffled."""
        return sum_by(
            self.keyed_rows(), ["date_reg", *(dimension.key for dimension in self.keys)]
        )


class Spellings:
    """The distinct raw labels in `dated_df` for each of `dimensions`, computed in one scan.

    Each row counts as one registration, unless the input has a `registration_count` column.
    """

    def __init__(
        self, dated_df: DataFrame, dimensions: Sequence[Dimension] = LABEL_DIMENSIONS
    ) -> None:
        self.dimensions = dimensions
        label_columns = [
            name for dimension in dimensions for name in dimension.attributes
        ]
        if "registration_count" not in dated_df.columns:
            dated_df = dated_df.selectExpr("*", "1L AS registration_count")
        self._rows = dated_df.selectExpr(
            *(f"coalesce({name}, '{UNKNOWN}') AS raw_{name}" for name in label_columns),
            f"* EXCEPT ({', '.join(label_columns)})",
        )
        normalised_columns = {
            name: normalise_label(f"raw_{name}") for name in label_columns
        }
        self._found = sum_by_grouping_sets(
            self._rows, list(map(_raw_column_names, dimensions)), normalised_columns
        )

    def of(self, dimension: Dimension) -> DataFrame:
        """Return one row per raw label, with its normalised attributes and `registration_count`."""
        raw_columns = _raw_column_names(dimension)
        return self._found[raw_columns].select(
            *raw_columns, *dimension.attributes, "registration_count"
        )

    def keyed(self, dimension_dfs: Mapping[Dimension, DataFrame]) -> KeyedSpellings:
        """Look up the surrogate key of each raw label in `dimension_dfs`."""

        def build_key_lookup(dimension: Dimension) -> DataFrame:
            joined_df = self.of(dimension).join(
                dimension_dfs[dimension], [*dimension.attributes], "left"
            )
            return materialise(joined_df.drop(*dimension.attributes), dimension.key)

        return KeyedSpellings(
            self._rows,
            map_concurrently(self._rows.sparkSession, build_key_lookup, dimension_dfs),
        )


def _raw_column_names(dimension: Dimension) -> tuple[str, ...]:
    return tuple(f"raw_{name}" for name in dimension.attributes)
