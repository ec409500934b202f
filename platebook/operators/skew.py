"""A many-to-one join that uses key salting to mitigate data skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both this minimum and the average shuffle partition size.
LEAST_HOT_ROWS = 500
# Maximum number of keys to salt. Any other key holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 500
# The sample fraction is chosen so that a key at the hot threshold yields this many rows.
SAMPLED_ROWS_PER_TASK = 200


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` with `lookup_df`, salting the hot keys of `rows`.

    Rows with a hot key are salted by a hash of their columns, and the matching rows in
    `lookup_df` are replicated once per salt value.
    """
    salt_count_sql = build_salt_count_sql(rows, on)
    if salt_count_sql is None:
        return rows.join(lookup_df, list(on), how)
    salted_df = rows.withColumn("_share", F.expr(f"pmod(hash(*), {salt_count_sql})"))
    replicated_df = lookup_df.withColumn(
        "_share", F.expr(f"explode(sequence(0, {salt_count_sql} - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_share"], how).drop("_share")


def build_salt_count_sql(rows: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salt values per key, or None if no key is hot.

    Hot keys are detected eagerly from a sample of `rows`, which should therefore be materialised.
    The sample only affects the join plan and cannot change its result.
    """
    row_count = rows.count()
    if row_count <= LEAST_HOT_ROWS:
        return None
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = SAMPLED_ROWS_PER_TASK / max(
        row_count / shuffle_partitions, LEAST_HOT_ROWS
    )
    # Cast to string so that both sides hash the same even if their key types differ in width.
    hash_sql = f"xxhash64({', '.join(f'string({name})' for name in on)})"
    key_counts_df = (
        rows.select(*on).sample(fraction, seed=0).groupBy(F.expr(hash_sql)).count()
    )
    hot_keys_df = key_counts_df.filter(F.col("count") > SAMPLED_ROWS_PER_TASK).orderBy(
        F.desc("count")
    )
    salt_counts = {
        f"{key_hash}L": ceil(n / SAMPLED_ROWS_PER_TASK)
        for key_hash, n in hot_keys_df.take(HOT_KEYS)
    }
    if not salt_counts:
        return None
    map_entries = ", ".join(f"{key_hash}, {n}" for key_hash, n in salt_counts.items())
    return f"IF({hash_sql} IN ({', '.join(salt_counts)}), map({map_entries})[{hash_sql}], 1)"
