"""JDBC access to a relational database, for reporting tools that cannot read Parquet."""

import logging
import re
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from platebook.errors import ConnectionFailedError, PlatebookError, QualityGateError
from platebook.runtime.session import is_local_mode

log = logging.getLogger(__name__)

BATCH_SIZE = 5_000
DEFAULT_MAX_CONNECTIONS = 8
MAX_WRITE_ATTEMPTS = 3

_CONFIG_PREFIX = "spark.platebook.jdbc"
# Matches a password in a URL, either as a parameter or in the credentials before the host.
_URL_PASSWORD_PATTERN = re.compile(
    r"(?i)((?:password|pwd)=)[^&;\s]*|(//[^/:@\s]*:)\S*(?=@)"
)


class Database:
    """A client for a JDBC `url` with connection `properties`, such as user, password and driver.

    `max_connections` limits how many tasks read or write concurrently. The JDBC driver jar must be
    on Spark's classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = DEFAULT_MAX_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections

    def require_connection(self) -> None:
        """Test the connection; on failure, raise with the URL, user and cause, password redacted."""
        try:
            self._connect().close()
        except (Py4JJavaError, PySparkException) as exc:
            cause = str(getattr(exc, "java_exception", exc)).splitlines()[0]
            user = self.properties.get("user", "the default user")
            message = f"cannot connect to {self.url} as {user}: {cause}"
            if password := self.properties.get("password"):
                message = message.replace(password, "***")
            raise ConnectionFailedError(
                _URL_PASSWORD_PATTERN.sub(r"\1\2***", message)
            ) from None

    def read_table(self, table: str, key_column: str) -> DataFrame:
        """Read `table` in parallel, range-partitioned on the numeric `key_column`."""
        bounds_sql = f"MIN({self.quote(key_column)}) AS least_key, MAX({self.quote(key_column)}) AS greatest_key"
        lower_bound, upper_bound = self.query(
            f"SELECT {bounds_sql} FROM {table}"
        ).collect()[0]
        partition_args = (
            key_column,
            int(lower_bound or 0),
            int(upper_bound or 0),
            self.connections,
        )
        return self.spark.read.jdbc(
            self.url, table, *partition_args, properties=self.properties
        )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite `table` with `df`, using batched inserts from the executors.

        A task that is retried after its transaction has committed inserts duplicate rows. A row
        count check detects this, and the table is then rewritten.
        """
        expected_count = df.count()
        writer = df.write.options(batchsize=BATCH_SIZE, numPartitions=self.connections)
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", self.properties)
            (actual_count,) = self.query(
                f"SELECT COUNT(*) AS row_count FROM {table}"
            ).collect()[0]
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %s rows instead of %s", table, actual_count, expected_count
            )
        raise QualityGateError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) answer", properties=self.properties
        )

    def attempt(self, *statements: str) -> str | None:
        """Execute the statements in order; return the first SQL error message, or None on success."""
        connection = self._connect()
        with closing(connection), closing(connection.createStatement()) as cursor:
            try:
                for statement in statements:
                    cursor.execute(statement)
            except Py4JJavaError as exc:
                gateway = self.spark.sparkContext._gateway
                if not is_instance_of(
                    gateway, exc.java_exception, "java.sql.SQLException"
                ):
                    raise
                return exc.java_exception.getMessage()
        return None

    def add_primary_key(self, table: str, column: str) -> str | None:
        """Make `column` the primary key; return the SQL error message on failure."""
        quoted_column = self.quote(column)
        statements = [f"ALTER TABLE {table} ADD PRIMARY KEY ({quoted_column})"]
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:")):
            statements.insert(
                0, f"ALTER TABLE {table} ALTER COLUMN {quoted_column} SET NOT NULL"
            )
        return self.attempt(*statements)

    def add_index(self, table: str, column: str) -> str | None:
        """Create an index on `column`; return the SQL error message on failure."""
        return self.attempt(
            f"CREATE INDEX {table}_by_{column} ON {table} ({self.quote(column)})"
        )

    def quote(self, column: str) -> str:
        """Quote a column name with the JDBC dialect Spark used to create the table."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            if name == "driver":
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    value
                )
            else:
                properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


def get_configured_database(spark: SparkSession) -> Database:
    """Build a `Database` from the Spark session config.

    The keys are `spark.platebook.jdbc.url`, `.user`, `.password`, `.driver` (the JDBC class) and
    `.connections`. Without a URL, a local session falls back to an embedded in-memory Derby
    database. The fallback is limited to local mode because remote executors could not reach it.
    """
    url = spark.conf.get(f"{_CONFIG_PREFIX}.url", None)
    if url is None:
        if not is_local_mode(spark):
            raise PlatebookError(
                f"set {_CONFIG_PREFIX}.url to a database that all executors can reach"
            )
        url = embedded_url(spark, "platebook")
    property_names = ("user", "password", "driver")
    config = {
        name: spark.conf.get(f"{_CONFIG_PREFIX}.{name}", None)
        for name in property_names
    }
    properties = {name: value for name, value in config.items() if value is not None}
    max_connections = int(
        spark.conf.get(f"{_CONFIG_PREFIX}.connections", str(DEFAULT_MAX_CONNECTIONS))
    )
    return Database(spark, url, properties, max_connections)


def embedded_url(spark: SparkSession, name: str) -> str:
    """Return the JDBC URL of an in-memory Derby database in the driver JVM."""
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{name};create=true"
