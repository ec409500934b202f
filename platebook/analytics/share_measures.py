"""Volume and market share measures for any grouping and slicer filters.

A single upfront `where` would be incorrect, because each measure treats the maker and model
filters differently: the focus volume overrides the maker filter and keeps the model filter, and
the market volume ignores both. These two filters are therefore applied by conditional aggregation
in a single pass, while the others filter the fact table. A volume without fact rows is null, not 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.filters import Filters, matches, split_filters
from platebook.operators.standings import with_group_total
from platebook.operators.star import StarSchema
from platebook.schema import MODEL
from platebook.settings import FOCUS_MAKER

# Salt the join between makers and the focus maker's groups so that no task handles every maker.
_MAKER_SALT_BUCKETS = 64


def total(
    star: StarSchema, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return `registrations` for every group that has volume under the filters."""
    return star.volume(by, filters).filter(F.isnotnull("registrations"))


def compute_focus_volume(
    star: StarSchema,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    focus_maker: str = FOCUS_MAKER,
) -> DataFrame:
    """Return `registrations` and `focus_registrations` for groups where either is non-null.

    When grouped by maker, every row shows the focus maker's volume, and each maker that the filters
    select in the model dimension is included, even where it has no volume of its own.
    """
    if "maker" in by:
        volumes_df = _expand_focus_volume_to_makers(star, by, filters, focus_maker)
    else:
        volumes_df = _compute_conditional_sums(star, by, filters, focus_maker)
    measures = ["registrations", "focus_registrations"]
    return (
        _filter_selected_groups(volumes_df, by, filters)
        .select(*by, *measures)
        .dropna("all", subset=measures)
    )


def focus_share(
    star: StarSchema,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    focus_maker: str = FOCUS_MAKER,
) -> DataFrame:
    """Return `focus_registrations` / `market_registrations` for groups with market volume."""
    volumes_df = _filter_selected_groups(
        _compute_conditional_sums(star, by, filters, focus_maker), by, filters
    )
    return volumes_df.filter(F.isnotnull("market_registrations")).select(
        *by,
        "focus_registrations",
        "market_registrations",
        F.try_divide("focus_registrations", "market_registrations").alias(
            "focus_share"
        ),
    )


def model_share(
    star: StarSchema, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return `registrations` as a share of the whole market, not of the model's own maker."""
    volumes_df = _compute_conditional_sums(star, by, filters, FOCUS_MAKER)
    return volumes_df.filter(F.isnotnull("registrations")).select(
        *by,
        "registrations",
        "market_registrations",
        F.try_divide("registrations", "market_registrations").alias("model_share"),
    )


def _sum_volumes_by_group(
    star: StarSchema, by: Sequence[str], filters: Filters | None, focus_maker: str
) -> DataFrame:
    """Sum the selected, focus and market volumes over each group's own rows."""
    product_filters, other_filters = split_filters(filters, MODEL.attributes)
    count = F.col("registration_count")
    is_focus = matches({**product_filters, "maker": focus_maker})
    return (
        star.labelled([*_exclude_product_columns(by), *MODEL.attributes], other_filters)
        .groupBy(*by)
        .agg(
            F.sum(F.when(matches(product_filters), count)).alias("registrations"),
            F.sum(F.when(is_focus, count)).alias("focus_registrations"),
            F.sum(count).alias("market_registrations"),
        )
    )


def _compute_conditional_sums(
    star: StarSchema, by: Sequence[str], filters: Filters | None, focus_maker: str
) -> DataFrame:
    volumes_df = _sum_volumes_by_group(star, by, filters, focus_maker)
    grain_by_measure = {
        "market_registrations": _exclude_product_columns(by),
        "focus_registrations": _exclude_maker_column(by),
    }
    for measure, grain in grain_by_measure.items():
        if len(grain) < len(by):
            volumes_df = with_group_total(
                volumes_df, measure, grain, star.few_models, of=measure
            )
    return volumes_df


def _expand_focus_volume_to_makers(
    star: StarSchema, by: Sequence[str], filters: Filters | None, focus_maker: str
) -> DataFrame:
    """Return each group's own volume, with the focus volume replicated to every selected maker."""
    product_filters, _ = split_filters(filters, MODEL.attributes)
    product_columns = [name for name in MODEL.attributes if name in by]
    selected_df = (
        star[MODEL.table]
        .filter(matches(product_filters))
        .select(*product_columns)
        .distinct()
    )
    salted_df = selected_df.withColumn(
        "lot", F.pmod(F.hash("maker"), _MAKER_SALT_BUCKETS)
    )

    # Salt -1 in `lot` matches no maker and preserves the row's own volume.
    max_salt = F.when(F.isnull("focus_registrations"), -1).otherwise(
        _MAKER_SALT_BUCKETS - 1
    )
    is_original_row = F.col("lot") == -1
    return (
        _sum_volumes_by_group(star, by, filters, focus_maker)
        .withColumn("lot", F.explode(F.sequence(F.lit(-1), max_salt)))
        .join(
            salted_df.withColumnRenamed("maker", "shown"),
            ["lot", *_exclude_maker_column(product_columns)],
            "left",
        )
        .filter(is_original_row | F.isnotnull("shown"))
        .withColumn("maker", F.coalesce("shown", "maker"))
        .groupBy(*by)
        .agg(
            F.sum(F.when(is_original_row, F.col("registrations"))).alias(
                "registrations"
            ),
            F.sum(F.when(~is_original_row, F.col("focus_registrations"))).alias(
                "focus_registrations"
            ),
        )
    )


def _filter_selected_groups(
    volumes_df: DataFrame, by: Sequence[str], filters: Filters | None
) -> DataFrame:
    product_filters, _ = split_filters(filters, set(by) & set(MODEL.attributes))
    return volumes_df.filter(matches(product_filters))


def _exclude_maker_column(by: Sequence[str]) -> list[str]:
    return [name for name in by if name != "maker"]


def _exclude_product_columns(by: Sequence[str]) -> list[str]:
    return [name for name in by if name not in MODEL.attributes]
