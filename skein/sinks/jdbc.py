"""Relational tables through JDBC: appends that a retried batch cannot repeat,
and upserts by key.

Spark writes rows in parallel with ``DataFrame.write.jdbc``; statements that
must run once per batch (a delete of a retried batch's rows, a merge from a
staging table) run on the driver through the JDBC driver itself.  Upserts take one row
per key, so parallel writers never race on a key.

Databases differ in their upsert statement: ``upsert_statement`` knows those of MySQL
(``ON DUPLICATE KEY``) and of PostgreSQL (``ON CONFLICT``), and writes the standard's
``MERGE`` for all others.  ``mysql_upserts`` gives the statements for a script instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(spark: SparkSession, url: str, names: list[str]) -> list[str]:
    """Column names quoted as the database at ``url`` wants them."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return [dialect.quoteIdentifier(name) for name in names]


def upsert_statement(url: str, table: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """The statement that inserts or updates ``table`` from ``staging``, for quoted column names.

    MySQL and PostgreSQL need a primary key or unique index on ``keys``.
    """
    names = ", ".join([*keys, *columns])
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        # without further columns, a known key is set to itself
        sets = ", ".join(f"{c} = VALUES({c})" for c in columns or keys)
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    if url.startswith("jdbc:postgresql:"):
        action = "UPDATE SET " + ", ".join(f"{c} = excluded.{c}" for c in columns) if columns else "NOTHING"
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON CONFLICT ({', '.join(keys)}) DO {action}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    update = "WHEN MATCHED THEN UPDATE SET " + ", ".join(f"{c} = s.{c}" for c in columns) + " " if columns else ""
    values = ", ".join(f"s.{c}" for c in [*keys, *columns])
    return (f"MERGE INTO {table} t USING {staging} s ON ({on}) {update}"
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def mysql_text(value: Column | str) -> Column:
    """Text as a MySQL string literal: quotes and backslashes doubled, all else as it is."""
    col = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("'"), F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''")), F.lit("'"))


def mysql_upserts(table: str, key: str, column: str) -> Column:
    """One complete upsert statement per row, for text columns that are never null."""
    return F.concat(F.lit(f"INSERT INTO {table}({key},{column}) VALUE("), mysql_text(key), F.lit(","), mysql_text(column),
                    F.lit(f") ON DUPLICATE KEY UPDATE {column}="), mysql_text(column), F.lit(";"))


@dataclass
class JdbcTable:
    """A target table: JDBC ``url``, ``table`` name, connection ``properties``."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Run one statement on the driver."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(statement)
            stmt.close()
        finally:
            conn.close()

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        (df.write.mode(mode).option("batchsize", str(self.batch_size))
         .jdbc(self.url, table, properties=self.properties))

    def append_batch(self, df: DataFrame, batch_id: int, batch_column: str = "batch_id") -> None:
        """Append a micro-batch's rows tagged with its id, after removing rows a
        failed earlier attempt of the same batch left behind."""
        spark = df.sparkSession
        tagged = df.withColumn(batch_column, F.lit(batch_id).cast("bigint"))
        self.write(tagged.limit(0), self.table, "append")  # creates the table if it is missing
        name = quoted(spark, self.url, [batch_column])[0]
        self.execute(spark, f"DELETE FROM {self.table} WHERE {name} = {int(batch_id)}")
        self.write(tagged, self.table, "append")

    def upsert(self, df: DataFrame, keys: list[str], columns: list[str], staging: str | None = None) -> None:
        """Insert or update one row per key: rows go to a staging table in parallel,
        then one statement applies them."""
        staging = staging or f"{self.table}_staging"
        self.write(df.select(*keys, *columns), staging, "overwrite")
        spark = df.sparkSession
        self.execute(spark, upsert_statement(self.url, self.table, staging, quoted(spark, self.url, keys),
                                             quoted(spark, self.url, columns)))
