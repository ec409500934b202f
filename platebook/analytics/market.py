"""Market-wide aggregates, precomputed so that reports only need to look up their metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.analytics.reports import exclude_sales_channels
from platebook.analytics.share_measures import model_share
from platebook.analytics.time_measures import prior_year
from platebook.functions.dates import to_month_key
from platebook.functions.labels import fuel_family
from platebook.functions.ratios import percent
from platebook.operators.standings import with_percentage, with_rank, with_group_total
from platebook.operators.star import StarSchema
from platebook.settings import FOCUS_MAKER, SALES_CHANNELS

SLICERS = ("year", "state", "colour", "fuel")


def compute_model_trends(star: StarSchema) -> DataFrame:
    """Return each model's volume, market share and year-to-date total for months with volume."""
    shares_df = model_share(star, ["year", "month_year_sort", "maker", "model"])
    ytd_window = Window.partitionBy("maker", "model", "year").orderBy("month_year_sort")
    return shares_df.select(
        "maker",
        "model",
        "month_year_sort",
        "registrations",
        "model_share",
        F.sum("registrations").over(ytd_window).alias("ytd_registrations"),
    )


def get_top_states_per_model(
    star: StarSchema, top_n: int = 10, channels: Sequence[str] = SALES_CHANNELS
) -> DataFrame:
    """Return the top states per model and year, excluding sales channels; ties break by name."""
    group_columns = ("year", "maker", "model")
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("registrations"), "state"
    )
    return (
        exclude_sales_channels(star, channels)
        .volume([*group_columns, "state"])
        .select(
            *group_columns,
            F.row_number().over(rank_window).alias("position"),
            "state",
            "registrations",
        )
        .filter(F.col("position") <= top_n)
    )


def compute_model_growth(star: StarSchema) -> DataFrame:
    """Return each model's yearly volume, growth, and rank within its maker and the market.

    `prior_year` is the volume of the model's previous year with registrations. Unlike the
    year-over-year measure, this skips gap years and compares a partial year with a full one.
    """
    model_window = Window.partitionBy("maker", "model").orderBy("year")
    growth_df = (
        star.volume(["year", "maker", "model"])
        .withColumn("prior_year", F.lag("registrations").over(model_window))
        .withColumn(
            "yoy_growth_pct", percent("registrations - prior_year", "prior_year")
        )
    )
    ranked_df = with_rank(
        growth_df, "rank_in_maker", ["year", "maker"], star.few_models
    )
    return with_rank(ranked_df, "rank_in_market", ["year"], star.few_models)


def build_slicer_cube(
    star: StarSchema, slicers: Sequence[str] = SLICERS, focus_maker: str = FOCUS_MAKER
) -> DataFrame:
    """Return volume, focus share and maker count for every subset of `slicers`; null means all.

    The cube expands each input row once per subset, so the fact is pre-aggregated by maker.
    """
    volume = F.col("volume")
    cube_df = (
        star.volume([*slicers, "maker"])
        .withColumnRenamed("registrations", "volume")
        .cube(*slicers)
        .agg(
            F.sum(volume).alias("registrations"),
            F.sum(F.when(F.col("maker") == focus_maker, volume)).alias(
                "focus_registrations"
            ),
            F.count_distinct("maker").alias("makers"),
        )
    )
    share = F.try_divide("focus_registrations", "registrations").alias("focus_share")
    return cube_df.select(
        *slicers, "registrations", "focus_registrations", share, "makers"
    )


def compute_share_changes(
    star: StarSchema, focus_maker: str = FOCUS_MAKER
) -> DataFrame:
    """Return share and rank of makers, fuel families and focus models in the first and last year."""
    first_year, last_year = (day and day.year for day in star.calendar_span())
    volumes_df = star.volume(
        ["year", "maker", "model", "fuel"], {"year": [first_year, last_year]}
    )
    members_df = (
        volumes_df.withColumns(
            {
                "fuel_family": fuel_family("fuel"),
                "focus_model": F.when(F.col("maker") == focus_maker, F.col("model")),
            }
        )
        .unpivot(
            ["year", "registrations"],
            ["maker", "fuel_family", "focus_model"],
            "subject",
            "member",
        )
        .filter(F.isnotnull("member"))
        .groupBy("subject", "year", "member")
        .agg(F.sum("registrations").alias("registrations"))
    )
    group_columns = ["subject", "year"]
    few_models = star.few_models
    ranked_df = with_rank(
        with_percentage(members_df, "pct", group_columns, few_models),
        "rank",
        group_columns,
        few_models,
    )
    return ranked_df.groupBy("subject", "member").agg(
        *(
            F.max(F.when(F.col("year") == year, F.col(metric))).alias(
                f"{prefix}_{metric}"
            )
            for metric in ("pct", "rank")
            for prefix, year in (("first", first_year), ("last", last_year))
        )
    )


def compute_channel_shares(
    star: StarSchema, channels: Sequence[str] = SALES_CHANNELS
) -> DataFrame:
    """Return the share of each maker's yearly volume registered through a sales channel.

    This volume is excluded from all state-level metrics, and its share can differ between makers.
    """
    count = F.col("registration_count")
    channel_count = F.when(F.col("state").isin(list(channels)), count).otherwise(0)
    return (
        star.labelled(["year", "maker", "state"])
        .groupBy("year", "maker")
        .agg(
            F.sum(count).alias("registrations"),
            F.sum(channel_count).alias("channel_registrations"),
        )
        .withColumn("channel_pct", percent("channel_registrations", "registrations"))
    )


def compute_growth_by_maker(star: StarSchema) -> DataFrame:
    """Decompose the market's year-over-year growth into each maker's `contribution`.

    A year's contributions sum to the market's growth. `share_change` is the market share that
    the maker gained or lost. Years without a prior period are excluded.
    """
    volumes_df = prior_year(star, ["year", "maker"])
    few_models = star.few_models
    totals_df = with_group_total(volumes_df, "market", ["year"], few_models)
    totals_df = with_group_total(
        totals_df, "prior_market", ["year"], few_models, of="prior_registrations"
    )
    current = F.zeroifnull("registrations")
    prior = F.zeroifnull("prior_registrations")
    return totals_df.filter("prior_market > 0").select(
        *volumes_df.columns,
        F.try_divide(current - prior, "prior_market").alias("contribution"),
        (F.try_divide(current, "market") - F.try_divide(prior, "prior_market")).alias(
            "share_change"
        ),
    )


def compute_rolling_shares(star: StarSchema, window_months: int = 12) -> DataFrame:
    """Return each maker's monthly volume and market share over the trailing `window_months`.

    A twelve-month window smooths out seasonality, unlike a single month or an early year-to-date
    total. A month is reported only if the calendar covers its full window.
    """
    first_month, last_month = (
        F.trunc(F.lit(day).cast("date"), "month") for day in star.calendar_span()
    )
    month_start = F.make_date("year", "month_number", F.lit(1))
    rolling_df = (
        star.volume(["year", "month_number", "maker"])
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1))))
        .withColumn("month", F.add_months(month_start, "later"))
        .filter(
            F.col("month").between(
                F.add_months(first_month, window_months - 1), last_month
            )
        )
        .groupBy(to_month_key("month").alias("month_year_sort"), "maker")
        .agg(F.sum("registrations").alias("registrations"))
    )
    return with_percentage(
        rolling_df, "market_share_pct", ["month_year_sort"], star.few_models
    )
