"""Year-to-date, prior-year and growth measures for any grouping and slicer filters.

The grouping's calendar attributes split the selected days into periods. Date filters only select
those days; the measures also read days outside the selection. The calendar is therefore turned into
a bridge table that maps each day to the periods and measures it contributes to, and the fact table
is aggregated through it in a single pass. A volume without fact rows is null, not 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.functions.dates import subtract_one_year
from platebook.functions.ratios import growth
from platebook.operators.filters import Filters, matches, split_filters
from platebook.operators.frames import union_by_name
from platebook.operators.star import StarSchema
from platebook.schema import CALENDAR

_CURRENT = "registrations"
_YTD = "ytd_registrations"
_PRIOR = "prior_registrations"


def compute_year_to_date(
    star: StarSchema, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return the volume from 1 January through each period's end, forward-filling empty periods."""
    return _evaluate_measures(star, by, filters, [_CURRENT, _YTD])


def prior_year(
    star: StarSchema, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return the volume of each period and of the same days one year earlier.

    The calendar ends with the data, so a partial year or month is compared with the same
    date range of the previous year.
    """
    return _evaluate_measures(star, by, filters, [_CURRENT, _PRIOR])


def compute_year_over_year(
    star: StarSchema, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return the `prior_year` volumes with the `yoy_growth` between them."""
    return prior_year(star, by, filters).withColumn(
        "yoy_growth", growth(_CURRENT, _PRIOR)
    )


def compute_all_time_measures(
    star: StarSchema, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return the current, year-to-date and prior-year volumes with year-over-year growth."""
    volumes_df = _evaluate_measures(star, by, filters, [_CURRENT, _YTD, _PRIOR])
    return volumes_df.withColumn("yoy_growth", growth(_CURRENT, _PRIOR))


def _evaluate_measures(
    star: StarSchema, by: Sequence[str], filters: Filters | None, measures: list[str]
) -> DataFrame:
    """Return one row per `by` group in which any of `measures` has a value."""
    period_columns = [name for name in by if name in CALENDAR.attributes]
    label_columns = [name for name in by if name not in period_columns]
    date_filters, label_filters = split_filters(filters, CALENDAR.attributes)
    calendar_df = _assign_periods(star.calendar, period_columns, date_filters)

    bridged_star = star.with_table(
        CALENDAR.table, _build_period_bridge(calendar_df, measures)
    )
    count = F.col("registration_count")
    volumes_df = (
        bridged_star.labelled(["period", "measure", *label_columns], label_filters)
        .groupBy("period", *label_columns)
        .agg(
            *(
                F.sum(F.when(F.col("measure") == name, count)).alias(name)
                for name in measures
            )
        )
    )
    periods_df = calendar_df.filter("full_date = period")
    if _YTD in measures:
        volumes_df = _accumulate_year_to_date(
            volumes_df, periods_df, label_columns, measures
        )
    joined_df = volumes_df.join(
        F.broadcast(periods_df.select("period", *period_columns)), "period"
    )
    return joined_df.select(*by, *measures)


def _assign_periods(
    calendar_df: DataFrame, period_columns: list[str], filters: Filters
) -> DataFrame:
    """Add `period` to the calendar: the period's last day for selected days, otherwise null.

    The calendar has only one row per day, so it is coalesced to one partition to avoid a shuffle.
    """
    flagged_df = calendar_df.coalesce(1).withColumn("selected", matches(filters))
    period_window = Window.partitionBy("selected", *period_columns)
    return flagged_df.withColumns(
        {
            "period": F.when(F.col("selected"), F.max("full_date").over(period_window)),
            "period_days": F.count("*").over(period_window),
        }
    )


def _build_period_bridge(calendar_df: DataFrame, measures: list[str]) -> DataFrame:
    """Build the bridge table from day to `period` and `measure`, with at most four rows per day."""
    selected_days_df = calendar_df.filter("selected")

    # Year to date is a running sum, so a day counts only towards the next period end of its year.
    period_end = F.when(F.col("full_date") == F.col("period"), F.col("period"))
    next_period_end = F.min(period_end).over(
        Window.partitionBy("year").orderBy(F.desc("full_date"))
    )

    # In a multi-day period, the last day of February also maps to the prior year's leap day.
    day = F.col("full_date")
    prior_day = subtract_one_year("full_date")
    extend_to_month_end = (day == F.last_day(day)) & (F.col("period_days") > 1)
    prior_dates = F.sequence(
        prior_day,
        F.when(extend_to_month_end, F.last_day(prior_day)).otherwise(prior_day),
    )
    prior_days_df = selected_days_df.select(
        F.explode(prior_dates).alias("full_date"), "period"
    ).distinct()

    days_by_measure = {
        _CURRENT: selected_days_df,
        _YTD: calendar_df.withColumn("period", next_period_end).filter(
            F.isnotnull("period")
        ),
        _PRIOR: prior_days_df.join(
            calendar_df.select("full_date", CALENDAR.key, "year"), "full_date"
        ),
    }
    return union_by_name(
        days_by_measure[name].select(
            CALENDAR.key, "year", "period", F.lit(name).alias("measure")
        )
        for name in measures
    )


def _accumulate_year_to_date(
    volumes_df: DataFrame,
    periods_df: DataFrame,
    label_columns: list[str],
    measures: list[str],
) -> DataFrame:
    """Convert year-to-date increments into running totals and forward-fill empty periods.

    Each row is exploded over the empty periods up to the next row of its series, so the cost
    scales with the output size and no cross join of all members and periods is needed.
    """
    period_ends_df = periods_df.groupBy("year").agg(
        F.sort_array(F.collect_list("period")).alias("ends")
    )
    series_window = Window.partitionBy("year", *label_columns).orderBy("period")
    running_totals_df = volumes_df.withColumn("year", F.year("period")).withColumns(
        {
            _YTD: F.sum(_YTD).over(series_window),
            "next_period": F.lead("period").over(series_window),
        }
    )
    start_index = F.array_position("ends", F.col("period"))
    stop_index = F.coalesce(
        F.array_position("ends", F.col("next_period")), F.size("ends") + 1
    )
    num_periods = F.when(F.isnull(_YTD), 1).otherwise(stop_index - start_index)
    filled_df = running_totals_df.join(F.broadcast(period_ends_df), "year").select(
        *label_columns,
        *measures,
        F.posexplode(F.slice("ends", start_index, num_periods)).alias("step", "period")
    )
    is_original_row = F.col("step") == 0
    return filled_df.withColumns(
        {
            name: F.when(is_original_row, F.col(name))
            for name in measures
            if name != _YTD
        }
    )
