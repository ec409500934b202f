"""Datasets for the charts on the three report pages: overview, focus maker and model.

Every dataset function takes the page's slicer `filters`. State-level datasets exclude the sales
channels, which are not geographic locations; all other totals include them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.analytics.share_measures import focus_share
from platebook.analytics.time_measures import compute_all_time_measures
from platebook.functions.labels import fuel_family
from platebook.operators.filters import Except, Filters, matches, split_filters
from platebook.operators.numbering import top_n_rows, with_position
from platebook.operators.standings import with_percentage, with_rank, with_group_total
from platebook.operators.star import StarSchema
from platebook.schema import CALENDAR, STATE
from platebook.settings import FOCUS_MAKER, FOCUS_MODEL, FUEL_FAMILIES, SALES_CHANNELS

MONTH_COLUMNS = ("month_year_sort", "month_year")


def exclude_sales_channels(
    star: StarSchema, channels: Sequence[str] = SALES_CHANNELS
) -> StarSchema:
    """Return the star schema with the sales channels removed from its state dimension."""
    states_df = star[STATE.table].filter(matches({"state": Except(channels)}))
    return star.with_table(STATE.table, states_df)


def build_kpi_cards(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the total, year-to-date volume and growth for the latest selected year.

    `as_of` is that year's last selected day. Without restricting to one year, growth would compare
    the full history with the same history minus its last twelve months.
    """
    date_filters, _ = split_filters(filters, CALENDAR.attributes)
    selected_days_df = star.calendar.filter(matches(date_filters))
    latest_day_df = (
        selected_days_df.selectExpr("year", "full_date AS as_of")
        .orderBy(F.desc("as_of"))
        .limit(1)
    )
    years = [row.year for row in latest_day_df.collect()]
    measures_df = compute_all_time_measures(
        star, ["year"], {**(filters or {}), "year": years}
    )
    return latest_day_df.join(measures_df, "year", "left")


def build_monthly_trend(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the volume per month, with the month's chronological `position`."""
    monthly_df = with_position(star.volume(MONTH_COLUMNS, filters), ["month_year_sort"])
    return monthly_df.select(*MONTH_COLUMNS, "position", "registrations")


def top_makers(
    star: StarSchema, filters: Filters | None = None, makers: int = 10
) -> DataFrame:
    """Return the top makers by volume; ties break by name."""
    return top_n_rows(
        star.volume(["maker"], filters), [F.desc("registrations"), "maker"], makers
    )


def build_fuel_trend(
    star: StarSchema,
    filters: Filters | None = None,
    families: Sequence[str] = FUEL_FAMILIES,
) -> DataFrame:
    """Return each fuel family's yearly volume and percentage, rounded after grouping the fuels."""
    volumes_df = (
        star.labelled(["year", "fuel"], filters)
        .groupBy("year", fuel_family("fuel", families).alias("fuel_family"))
        .agg(F.sum("registration_count").alias("registrations"))
    )
    return with_percentage(volumes_df, "pct_of_year", within=["year"], few=True)


def build_state_volumes(
    star: StarSchema,
    filters: Filters | None = None,
    channels: Sequence[str] = SALES_CHANNELS,
) -> DataFrame:
    """Return the volume per state, excluding sales channels."""
    return exclude_sales_channels(star, channels).volume(["state"], filters)


def build_focus_share_trend(
    star: StarSchema, filters: Filters | None = None, maker: str = FOCUS_MAKER
) -> DataFrame:
    """Return the market volume and the maker's share per month."""
    shares_df = focus_share(star, MONTH_COLUMNS, filters, maker)
    return _select_share_columns(shares_df, MONTH_COLUMNS)


def build_model_mix(
    star: StarSchema, filters: Filters | None = None, maker: str = FOCUS_MAKER
) -> DataFrame:
    """Return each of the maker's models with its yearly share and rank within the maker."""
    volumes_df = star.volume(["year", "model"], {**(filters or {}), "maker": maker})
    shares_df = with_group_total(volumes_df, "whole", ["year"], star.few_models).select(
        *volumes_df.columns,
        F.try_divide("registrations", "whole").alias("share_of_maker")
    )
    return with_rank(shares_df, "rank_in_year", ["year"], star.few_models)


def build_focus_share_by_state(
    star: StarSchema,
    filters: Filters | None = None,
    maker: str = FOCUS_MAKER,
    channels: Sequence[str] = SALES_CHANNELS,
) -> DataFrame:
    """Return the market volume and the maker's share per state, excluding sales channels."""
    shares_df = focus_share(
        exclude_sales_channels(star, channels), ["state"], filters, maker
    )
    return _select_share_columns(shares_df, ["state"])


def build_colour_mix(
    star: StarSchema, filters: Filters | None = None, maker: str = FOCUS_MAKER
) -> DataFrame:
    """Return the maker's volume and share per colour."""
    share = F.try_divide(
        "registrations", F.sum("registrations").over(Window.partitionBy("maker"))
    )
    volumes_df = star.volume(["maker", "colour"], {**(filters or {}), "maker": maker})
    return volumes_df.withColumn("colour_share", share).drop("maker")


def build_model_trend(
    star: StarSchema,
    filters: Filters | None = None,
    maker: str = FOCUS_MAKER,
    model: str = FOCUS_MODEL,
) -> DataFrame:
    """Return the model's volume per month."""
    return star.volume(
        MONTH_COLUMNS, {**(filters or {}), "maker": maker, "model": model}
    )


def build_model_top_states(
    star: StarSchema,
    filters: Filters | None = None,
    maker: str = FOCUS_MAKER,
    model: str = FOCUS_MODEL,
    channels: Sequence[str] = SALES_CHANNELS,
    states: int = 10,
) -> DataFrame:
    """Return the model's top states by volume, excluding sales channels; ties break by name."""
    volumes_df = build_state_volumes(
        star, {**(filters or {}), "maker": maker, "model": model}, channels
    )
    return top_n_rows(volumes_df, [F.desc("registrations"), "state"], states)


def _select_share_columns(shares_df: DataFrame, by: Sequence[str]) -> DataFrame:
    market_volume = F.col("market_registrations").alias("registrations")
    return shares_df.select(*by, market_volume, "focus_registrations", "focus_share")
