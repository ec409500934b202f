"""SparkSession setup with defaults tuned for registration data."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A registration takes about six bytes in Parquet, so even a small file holds many rows.
    "spark.sql.files.openCostInBytes": "512k",
    # Files written by pandas may contain nanosecond timestamps, which Spark otherwise rejects.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Codegen compilation is about 10% of runtime on small data, so reuse classes across stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Runs in local mode if `local_cores` is given; otherwise `spark-submit` sets the master.
    The SQL defaults never override values from the cluster configuration or `settings`.
    """
    conf = SparkConf().setAppName("platebook")
    if local_cores is not None:
        conf.setMaster(f"local[{local_cores}]")
        conf.set("spark.sql.shuffle.partitions", str(local_cores))
        conf.setAll(list(LOCAL_DEFAULTS.items()))
    conf.setAll(list((settings or {}).items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def override_sql_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
