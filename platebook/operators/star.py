"""The star schema: a fact table, its five dimensions, and the joins shared by all analyses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.filters import Filters, active_filters, matches, split_filters
from platebook.operators.frames import fits_broadcast
from platebook.operators.skew import salted_join
from platebook.operators.summaries import sum_by
from platebook.schema import (
    CALENDAR,
    DIMENSIONS,
    FACT_TABLE,
    FACT_LABEL_COLUMNS,
    LABEL_DIMENSIONS,
    MODEL,
    Dimension,
)


class StarSchema:
    """The six warehouse tables, accessed by name and loaded lazily."""

    def __init__(self, table_loader: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(table_loader)

    @classmethod
    def of(
        cls, fact_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
    ) -> StarSchema:
        """Create a star schema from existing DataFrames."""
        tables = {dimension.table: df for dimension, df in dimension_dfs.items()}
        return cls((tables | {FACT_TABLE: fact_df}).__getitem__)

    def __getitem__(self, table_name: str) -> DataFrame:
        return self._open_table(table_name)

    @property
    def fact(self) -> DataFrame:
        return self[FACT_TABLE]

    @property
    def calendar(self) -> DataFrame:
        return self[CALENDAR.table]

    @cached_property
    def few_models(self) -> bool:
        """Whether the model dimension, which grows with the feed, is small enough to broadcast."""
        return fits_broadcast(self[MODEL.table])

    def label_dimensions(self) -> dict[Dimension, DataFrame]:
        """Return the model, state, colour and fuel dimension tables."""
        return {dimension: self[dimension.table] for dimension in LABEL_DIMENSIONS}

    def with_table(self, table_name: str, df: DataFrame) -> StarSchema:
        """Return a copy of this star schema with one table replaced."""
        return StarSchema(lambda name: df if name == table_name else self[name])

    def calendar_span(self) -> tuple[date | None, date | None]:
        """Return the calendar's first and last date, or (None, None) if it is empty."""
        return tuple(
            self.calendar.coalesce(1)
            .agg(F.min("full_date"), F.max("full_date"))
            .first()
        )

    def flattened(self, how: str = "inner") -> DataFrame:
        """Denormalise the fact table by joining all five dimensions.

        If the model dimension is too large to broadcast, a salted join spreads the rows of
        best-selling models across tasks.
        """
        df, models_df = self.fact, self[MODEL.table]
        if self.few_models:
            df = df.join(F.broadcast(models_df), MODEL.key, how)
        else:
            df = salted_join(df, models_df, [MODEL.key], how)
        for dimension in DIMENSIONS:
            if dimension is not MODEL:
                df = df.join(self[dimension.table], get_join_keys(df, dimension), how)
        return df

    def labelled(
        self, attributes: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        """Return `attributes` and `registration_count` for matching rows, ready to aggregate.

        Only referenced dimensions are joined, so a fact row is dropped as unmatched only if its
        key is missing from one of those. The calendar (one row per day) and small label dimensions
        are broadcast. Before a larger dimension is joined, the rows are pre-aggregated by key to
        avoid a skewed shuffle.
        """
        dimension_dfs = self._filtered_dimensions(attributes, active_filters(filters))
        large_dimensions = [
            dimension
            for dimension in dimension_dfs
            if dimension is not CALENDAR and not fits_broadcast(self[dimension.table])
        ]
        df = self.fact
        for dimension, dimension_df in dimension_dfs.items():
            if dimension not in large_dimensions:
                df = df.join(F.broadcast(dimension_df), get_join_keys(df, dimension))
        if large_dimensions:
            joined_attributes = [name for name in attributes if name in df.columns]
            df = sum_by(
                df,
                [
                    *joined_attributes,
                    *(dimension.key for dimension in large_dimensions),
                ],
            )
        for dimension in large_dimensions:
            df = df.join(dimension_dfs[dimension], get_join_keys(df, dimension))
        return df.select(*attributes, "registration_count")

    def volume(
        self, group_columns: Sequence[str], filters: Filters | None = None
    ) -> DataFrame:
        """Return total `registrations` for each group that has rows matching `filters`."""
        df = self.labelled(group_columns, filters)
        return df.groupBy(*group_columns).agg(
            F.sum("registration_count").alias("registrations")
        )

    def _filtered_dimensions(
        self, attributes: Sequence[str], filters: Filters
    ) -> dict[Dimension, DataFrame]:
        referenced_columns = {*attributes, *filters}
        columns_by_dimension = {
            dimension: referenced_columns & set(dimension.attributes)
            for dimension in LABEL_DIMENSIONS
        }
        calendar_columns = referenced_columns - set(FACT_LABEL_COLUMNS)
        if calendar_columns and (
            unknown_columns := calendar_columns - set(self.calendar.columns)
        ):
            raise ValueError(
                f"no dimension has the attributes {sorted(unknown_columns)}"
            )
        dimension_dfs = {}
        for dimension, columns in (
            {CALENDAR: calendar_columns} | columns_by_dimension
        ).items():
            if columns:
                dimension_filters, _ = split_filters(filters, columns)
                df = self[dimension.table]
                dimension_dfs[dimension] = (
                    df.filter(matches(dimension_filters)) if dimension_filters else df
                )
        return dimension_dfs


def get_join_keys(fact_df: DataFrame, dimension: Dimension) -> list[str]:
    """Return the keys for joining `fact_df` to `dimension`.

    A fact partitioned by year also joins the calendar on `year`, so date filters prune partitions.
    """
    join_on_year = dimension is CALENDAR and "year" in fact_df.columns
    return [dimension.key, "year"] if join_on_year else [dimension.key]
