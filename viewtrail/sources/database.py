"""Read and write relational database tables over JDBC.

Spark commits each task independently, so a failed write would leave a table partially updated.
Overwrites and upserts therefore load a staging table in parallel, and the database then applies it
in a single transaction. No rows pass through the Spark driver.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    timestamp_micros,
    to_json,
    unix_micros,
)

from viewtrail.session import materialize
from viewtrail.tables import Field, Table

POSTGRESQL = "jdbc:postgresql:"
DERBY = "jdbc:derby:"
# Some databases cannot index or compare unbounded text types.
TEXT_KEY_TYPE = "VARCHAR(700)"
# The SQLSTATE class that includes "table not found" errors.
UNDEFINED_OBJECT_SQLSTATE_CLASS = "42"

# Builds the SQL that applies a staging table, given its name and the quoted column names.
StatementBuilder = Callable[[str, dict[str, str]], list[str]]


@dataclass(frozen=True)
class DatabaseTable:
    """A database table. `options` are Spark's JDBC options, such as `user` or `batchsize`.

    Set `split_by` to a numeric or time column to read in `connections` range partitions.
    Column matching is case-insensitive. Except in PostgreSQL, arrays are stored as JSON strings.
    """

    url: str = field(repr=False)
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.split_by:
            return self._load(spark, dbtable=self.name)
        column = self.split_by
        bounds_query = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.name}"
        )
        low, high = (
            self._load(spark, query=bounds_query)
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        partition_options = {
            "partitionColumn": column,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._load(
            spark, dbtable=self.name, **({} if low is None else partition_options)
        )

    def read_as(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the columns defined by `table`, parsing any JSON-encoded arrays."""
        df = self.read(spark)
        string_columns = {
            name.lower() for name, dtype in df.dtypes if dtype == "string"
        }

        def decode_column(column: Field) -> Column:
            if column.type.startswith("array") and column.name in string_columns:
                return from_json(column.name, column.type)
            return col(column.name)

        return df.select(
            *(decode_column(column).alias(column.name) for column in table.fields)
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table's contents with `df`.

        An existing table keeps its definition and grants. PostgreSQL and Derby use a transactional
        TRUNCATE, which fails if foreign keys reference the table. Other databases use DELETE.
        """
        clear_sql = (
            "TRUNCATE TABLE"
            if self.url.startswith((POSTGRESQL, DERBY))
            else "DELETE FROM"
        )
        self._apply(
            df, (), lambda *args: [f"{clear_sql} {self.name}", self._insert(*args)]
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], insert_only: Sequence[str] = ()
    ) -> None:
        """Atomically upsert `df` into the table, matching on `key`.

        `df` must have one row per key. Updates also write nulls, but preserve `insert_only` columns
        and columns absent from `df`. A missing table is created with a unique index on the key.
        """
        self._apply(df, key, lambda *args: self.merge_sql(*args, key, insert_only))

    def merge_sql(
        self,
        staging: str,
        quoted: dict[str, str],
        key: Sequence[str],
        insert_only: Sequence[str],
    ) -> list[str]:
        """Build the SQL to upsert from `staging`. PostgreSQL uses ON CONFLICT (MERGE needs 15+)."""
        quoted_keys = [quoted[name] for name in key]
        update_columns = (
            column
            for name, column in quoted.items()
            if name not in (*key, *insert_only)
        )
        assignments = ", ".join(
            f"{column} = excluded.{column}" for column in update_columns
        )
        if self.url.startswith(POSTGRESQL):
            action = f"UPDATE SET {assignments}" if assignments else "NOTHING"
            return [
                f"{self._insert(staging, quoted)} ON CONFLICT ({', '.join(quoted_keys)}) DO {action}"
            ]
        condition = " AND ".join(
            f"known.{column} = excluded.{column}" for column in quoted_keys
        )
        target = f"{self.name} known"
        source = f"{staging} excluded"
        update = f"MERGE INTO {target} USING {source} ON {condition} WHEN MATCHED THEN UPDATE SET "
        # Insert separately: Derby checks constraints only on the last row that a MERGE inserts.
        is_new = f"NOT EXISTS (SELECT 1 FROM {target} WHERE {condition})"
        insert = f"{self._insert(source, quoted)} WHERE {is_new}"
        return [update + assignments, insert] if assignments else [insert]

    def append(self, df: DataFrame) -> None:
        """Append `df` with one commit per task, creating the table if it does not exist."""
        self._save(self._storable(df), self.name)

    def append_new(self, df: DataFrame, key: Sequence[str], time_column: str) -> None:
        """Append rows with a new `key` and `time_column` combination, making replays idempotent.

        Only existing rows within the time range of `df` are fetched.
        """
        self.append(df.limit(0))
        bounds = df.agg(
            F.min(unix_micros(time_column)), F.max(unix_micros(time_column))
        ).first()
        start, end = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
        existing = self.read(df.sparkSession).filter(
            col(time_column).between(start, end)
        )
        self.append(
            materialize(
                df.join(existing, [*key, time_column], "left_anti").select(*df.columns)
            )
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute `statements` against the table's database in a single transaction."""
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _apply(
        self, df: DataFrame, key: Sequence[str], build_sql: StatementBuilder
    ) -> None:
        """Load `df` into a new staging table, run the SQL from `build_sql`, and drop the table."""
        spark, df = df.sparkSession, materialize(self._storable(df))
        suffix = uuid.uuid4().hex[:12]
        staging = "".join(self.name.rpartition(".")[:2]) + f"viewtrail_stage_{suffix}"
        with self._transaction(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        if not self._exists(spark):
            self._save(df.limit(0), self.name, key)
            if key:
                index_spec = (
                    f"{self.name} ({', '.join(quote + name + quote for name in key)})"
                )
                self.execute(
                    spark, f"CREATE UNIQUE INDEX viewtrail_key_{suffix} ON {index_spec}"
                )
        names_by_lower = {
            name.lower(): name for name in self._load(spark, dbtable=self.name).columns
        }
        target_names = {
            name: names_by_lower.get(name.lower(), name) for name in df.columns
        }
        staging_df = df.toDF(*target_names.values())

        self._save(staging_df.limit(0), staging, [target_names[name] for name in key])
        try:
            self._save(staging_df, staging)
            (staged_count,) = self._load(
                spark, query=f"SELECT COUNT(*) AS n FROM {staging}"
            ).first()
            # If an executor is lost just after a task commits, the retry writes duplicate rows.
            if staged_count != df.count():
                raise RuntimeError(
                    f"rows for {self.name} were staged twice; run the job again"
                )
            quoted = {
                name: quote + column + quote for name, column in target_names.items()
            }
            self.execute(spark, *build_sql(staging, quoted))
        finally:
            self.execute(spark, f"DROP TABLE {staging}")

    def _insert(self, staging: str, quoted: dict[str, str]) -> str:
        columns = ", ".join(quoted.values())
        return f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}"

    def _exists(self, spark: SparkSession) -> bool:
        try:
            self.execute(spark, f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                UNDEFINED_OBJECT_SQLSTATE_CLASS
            ):
                return False
            raise
        return True

    def _storable(self, df: DataFrame) -> DataFrame:
        if self.url.startswith(POSTGRESQL):
            return df
        array_columns = (name for name, dtype in df.dtypes if dtype.startswith("array"))
        return df.withColumns({name: to_json(name) for name in array_columns})

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a connection from Spark's JDBC factory; commit on success, roll back on error."""
        sql, settings = spark._jvm.org.apache.spark.sql, self._settings(
            dbtable=self.name
        )
        settings = spark._jvm.PythonUtils.toScalaMap(
            {k: str(v) for k, v in settings.items()}
        )
        options = sql.execution.datasources.jdbc.JDBCOptions(settings)
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _settings(self, **overrides: object) -> dict:
        return {"url": self.url, "fetchsize": 10_000} | self.options | overrides

    def _load(self, spark: SparkSession, **read_options: object) -> DataFrame:
        return (
            spark.read.format("jdbc").options(**self._settings(**read_options)).load()
        )

    def _save(self, df: DataFrame, name: str, key: Sequence[str] = ()) -> None:
        string_keys = [
            column for column, dtype in df.dtypes if column in key and dtype == "string"
        ]
        defaults = {"numPartitions": self.connections}
        if string_keys:
            defaults["createTableColumnTypes"] = ", ".join(
                f"`{c}` {TEXT_KEY_TYPE}" for c in string_keys
            )
        writer = df.write.format("jdbc").options(
            **(defaults | self._settings(dbtable=name))
        )
        writer.mode("append").save()
