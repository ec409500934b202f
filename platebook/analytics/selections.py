"""Compute measures for any number of saved report selections in one pass over the fact table.

A selection has a `filter_id`, an inclusive range from `date_from` to `date_to`, and one filter
value each for maker, model, state, colour and fuel. Null means no restriction.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platebook.functions.dates import get_prior_period_end, subtract_one_year
from platebook.functions.ratios import growth
from platebook.operators.star import StarSchema
from platebook.operators.summaries import sum_by
from platebook.runtime.scratch import materialise
from platebook.schema import FACT_LABEL_COLUMNS, MODEL
from platebook.settings import FOCUS_MAKER

_FILTER_COLUMNS = ("date_from", "date_to", *FACT_LABEL_COLUMNS)

# Label columns ordered by typical selectivity on the fact table, most selective first.
_LABELS_BY_SELECTIVITY = ("model", "state", "colour", "maker", "fuel")


def compute_share_measures_by_selection(
    star: StarSchema, selections_df: DataFrame, focus_maker: str = FOCUS_MAKER
) -> DataFrame:
    """Return each selection's volume, focus maker volume, market volume and both market shares."""
    wildcard = F.lit(None).cast("string")
    overrides = {
        "registrations": {},
        "focus_registrations": {"maker": F.lit(focus_maker)},
        "market_registrations": {"maker": wildcard, "model": wildcard},
    }
    return _compute_selection_volumes(star, selections_df, overrides).withColumns(
        {
            "focus_share": F.try_divide("focus_registrations", "market_registrations"),
            "selection_share": F.try_divide("registrations", "market_registrations"),
        }
    )


def compute_time_measures_by_selection(
    star: StarSchema, selections_df: DataFrame
) -> DataFrame:
    """Return volume, year to date, prior year and growth per selection, clipped to the calendar."""
    calendar_start, calendar_end = (
        F.lit(day).cast("date") for day in star.calendar_span()
    )
    start_date = F.greatest("date_from", calendar_start)
    end_date = F.least("date_to", calendar_end)

    def build_date_override(date_from: Column, date_to: Column) -> dict[str, Column]:
        """Override the date range, unless the clipped range is inverted and so matches nothing."""
        return {
            "date_from": F.when(start_date <= end_date, date_from).otherwise(
                start_date
            ),
            "date_to": F.when(start_date <= end_date, date_to).otherwise(end_date),
        }

    overrides = {
        "registrations": {},
        "ytd_registrations": build_date_override(F.trunc(end_date, "year"), end_date),
        "prior_registrations": build_date_override(
            subtract_one_year(start_date), get_prior_period_end(start_date, end_date)
        ),
    }
    volumes_df = _compute_selection_volumes(star, selections_df, overrides)
    return volumes_df.withColumn(
        "yoy_growth", growth("registrations", "prior_registrations")
    )


def _compute_selection_volumes(
    star: StarSchema,
    selections_df: DataFrame,
    overrides: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return one volume column per entry of `overrides`, computed with those filters overridden.

    Requests that differ only in their dates share a label set. Volumes are aggregated by label set
    and day, and the date ranges are applied to that small result.
    """
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            *(
                filter_overrides.get(name, F.col(name)).alias(name)
                for name in _FILTER_COLUMNS
            ),
        )
        for measure, filter_overrides in overrides.items()
    ]
    requests_df = materialise(
        selections_df.select("filter_id", F.inline(F.array(*measure_structs)))
        .withColumn("label_set", F.monotonically_increasing_id())
        .withColumn(
            "label_set",
            F.min("label_set").over(Window.partitionBy(*FACT_LABEL_COLUMNS)),
        ),
        "selections",
    )
    daily_df = _compute_daily_volumes(
        star, requests_df.select("label_set", *FACT_LABEL_COLUMNS).distinct()
    )
    in_range = F.expr(
        "full_date BETWEEN coalesce(date_from, full_date) AND coalesce(date_to, full_date)"
    )
    aggregations = (
        F.sum(F.when(in_range & (F.col("measure") == measure), F.col("volume"))).alias(
            measure
        )
        for measure in overrides
    )
    volumes_df = (
        daily_df.join(requests_df, "label_set").groupBy("filter_id").agg(*aggregations)
    )
    return selections_df.select("filter_id").join(volumes_df, "filter_id", "left")


def _compute_daily_volumes(star: StarSchema, label_sets_df: DataFrame) -> DataFrame:
    """Return `volume` per label set and day. Labels are matched once per cell, not once per day."""
    daily_cells_df = materialise(
        _aggregate_daily_cells(star, label_sets_df), "selection-summaries"
    )
    matches_df = _match_cells(daily_cells_df.select("cell").distinct(), label_sets_df)
    return (
        daily_cells_df.join(materialise(matches_df, "matches"), "cell")
        .groupBy("label_set", "full_date")
        .agg(F.sum("registration_count").alias("volume"))
    )


def _aggregate_daily_cells(star: StarSchema, label_sets_df: DataFrame) -> DataFrame:
    """Return daily counts per `cell`: a state, colour and fuel at market, maker or model level.

    A cell's `detail` is 0, 1 or 2 respectively. Makers and models that no label set references are
    aggregated together, so the output size depends on the calendar and the selections rather than
    on the size of the fact table.
    """
    models_df = star[MODEL.table]
    for name in MODEL.attributes:
        referenced_df = label_sets_df.select(F.col(name).alias("named")).distinct()
        models_df = models_df.join(referenced_df, F.col(name) == F.col("named"), "left")
        models_df = models_df.withColumn(name, F.col("named")).drop("named")
    coarse_star = star.with_table(MODEL.table, materialise(models_df, "named-models"))
    market_grain = [
        "full_date",
        *(name for name in FACT_LABEL_COLUMNS if name not in MODEL.attributes),
    ]
    model_grain = [*market_grain, *MODEL.attributes]
    rollup_df = (
        sum_by(coarse_star.labelled(model_grain), model_grain)
        .groupingSets(
            [market_grain, [*market_grain, "maker"], model_grain], *model_grain
        )
        .agg(
            (2 - F.grouping("maker") - F.grouping("model")).alias("detail"),
            F.sum("registration_count").alias("registration_count"),
        )
    )
    filtered_df = rollup_df.filter(
        "detail = 0 OR IF(detail = 1, maker, model) IS NOT NULL"
    )
    cell = F.struct("detail", *FACT_LABEL_COLUMNS).alias("cell")
    return filtered_df.select(cell, "full_date", "registration_count")


def _match_cells(cells_df: DataFrame, label_sets_df: DataFrame) -> DataFrame:
    """Join each `label_set` to every matching `cell` at the coarsest grain that can answer it.

    Wildcards rule out a plain equi-join, so each label set uses its most selective label as a
    blocking key. Each cell is exploded into one key for each of its five labels plus a wildcard
    key, and the remaining labels are compared only for the resulting candidate pairs.
    """
    blocking_keys = {
        name: F.expr(f"struct({index} AS place, {name} AS label)")
        for index, name in enumerate(_LABELS_BY_SELECTIVITY)
    }
    wildcard_key = F.expr("struct(-1 AS place, '' AS label)")
    candidate_keys = (
        F.when(F.isnotnull(name), key) for name, key in blocking_keys.items()
    )
    keyed_sets_df = label_sets_df.select(
        "label_set",
        F.expr("IF(model IS NULL, int(maker IS NOT NULL), 2) AS detail"),
        F.coalesce(*candidate_keys, wildcard_key).alias("anchor"),
        *(F.col(name).alias(f"wanted_{name}") for name in FACT_LABEL_COLUMNS),
    )
    return (
        cells_df.select("cell", "cell.*")
        .withColumn("anchor", F.explode(F.array(*blocking_keys.values(), wildcard_key)))
        .join(keyed_sets_df, ["detail", "anchor"])
        .filter(
            " AND ".join(
                f"coalesce(wanted_{name}, {name}) <=> {name}"
                for name in FACT_LABEL_COLUMNS
            )
        )
        .select("cell", "label_set")
    )
