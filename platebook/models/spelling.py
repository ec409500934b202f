"""Fuzzy-match maker names that cleaning misses, such as typos and dropped accents, for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.operators.cleaning import count_cleaned
from platebook.operators.components import find_connected_components
from platebook.operators.numbering import add_row_numbers
from platebook.operators.skew import salted_join
from platebook.runtime.scratch import materialise
from platebook.settings import DEFAULT_YEARS, YearRange

# Shorter names produce too many false matches at edit distance 1.
MIN_LENGTH = 5

# Longer patterns are replaced by their 64-character SHA-256 hex digest.
_MAX_UNHASHED_PATTERN_LENGTH = 63


def spelling_groups(
    raw_df: DataFrame, years: YearRange = DEFAULT_YEARS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Map each cleaned maker name to the most common spelling in its group of similar names.

    Two names match if their Levenshtein distance is 1, and groups are the connected components of
    those matches. Names are ranked by volume, so a group's minimum rank is its `proposed_maker`.
    """
    counts_df = count_cleaned(raw_df, ["maker"], years).toDF("maker", "registrations")
    makers_df = add_row_numbers(
        materialise(counts_df, "makers"), [F.desc("registrations"), "maker"], "rank"
    )
    components_df = find_connected_components(
        _build_one_edit_edges(makers_df.filter(F.length("maker") >= min_length))
    )
    joined_df = makers_df.join(components_df.toDF("rank", "root"), "rank", "left")
    members_df = materialise(
        joined_df.withColumn("root", F.coalesce("root", "rank")), "spelling-groups"
    )
    groups_df = members_df.groupBy("root").agg(
        F.max(F.when(F.col("rank") == F.col("root"), F.col("maker"))).alias(
            "proposed_maker"
        ),
        F.count("*").alias("group_size"),
        F.sum("registrations").alias("group_registrations"),
    )
    return salted_join(members_df, groups_df, ["root"]).drop("root", "rank")


def _build_one_edit_edges(makers_df: DataFrame) -> DataFrame:
    """Return edges between ranks that give the same components as all pairs at edit distance 1.

    Each name generates a pattern for every position where a wildcard can be substituted or
    inserted: `Okkaro`, `Okcaro` and `Okaro` all generate `Ok*aro`. Two names are one edit apart if
    and only if they share a pattern, so linking each name to the pattern's minimum rank avoids
    pairwise comparison. A pattern matches at most one name per character of the alphabet.
    """
    length = F.length("maker")
    position = F.col("place")
    num_replaced = F.col("replaced")
    remaining_text = F.concat(
        F.left("maker", position), F.substr("maker", position + num_replaced + 1)
    )
    pattern = F.when(
        length - num_replaced <= _MAX_UNHASHED_PATTERN_LENGTH, remaining_text
    ).otherwise(F.sha2(remaining_text, 256))
    patterns_df = (
        makers_df.withColumn("place", F.explode(F.sequence(F.lit(0), length)))
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .filter(position + num_replaced <= length)
        .select("rank", "place", pattern.alias("pattern"))
    )
    min_rank = F.min("rank").over(Window.partitionBy("place", "pattern"))
    return patterns_df.select("rank", min_rank.alias("first"))
