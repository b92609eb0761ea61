"""Relational databases over JDBC: partitioned reads, appends, positional loads, and
update/delete by key.

Reads and appends are Spark's JDBC source and sink. Spark has no JDBC update or delete, so those
stage the rows in a table with one parallel write and then run a single set-based statement on
the database through the JVM's ``DriverManager`` (one statement, not one per row). The statement
text is dialect specific; ``update_statement`` and ``delete_statement`` build it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.keyed import latest_per_key
from logloom.plans.backfill import cyclic_lookup
from logloom.tables import upsert_table


@dataclass(frozen=True)
class Connection:
    """Where and how to connect; credentials come from the caller, never from code."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    dialect: str = "ansi"  # "mysql" for UPDATE ... JOIN, otherwise standard MERGE/EXISTS forms


def read_jdbc(spark: SparkSession, conn: Connection, table: str, columns: list[str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8, predicate: str | None = None) -> DataFrame:
    """A table (or some of its columns), read in ``num_partitions`` parallel ranges of
    ``partition_column`` when given; filters added later are pushed into the database query."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", table)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    df = reader.load()
    if predicate:
        df = df.where(predicate)
    return df.select(*columns) if columns else df


def jdbc_append(df: DataFrame, conn: Connection, table: str, batch_size: int = 1000,
                max_connections: int = 8) -> None:
    """Insert rows by column name, with bounded batches and connections."""
    (df.write.format("jdbc").mode("append")
     .option("url", conn.url).option("dbtable", table).option("batchsize", str(batch_size))
     .option("numPartitions", str(max_connections)).options(**conn.properties).save())


def target_columns(spark: SparkSession, conn: Connection, table: str) -> list[str]:
    """The target table's column names in table order (a query that returns no rows)."""
    return read_jdbc(spark, conn, f"(SELECT * FROM {table} WHERE 1 = 0) t").columns


def jdbc_load_positional(spark: SparkSession, df: DataFrame, conn: Connection, table: str,
                         batch_size: int = 1000, max_connections: int = 8) -> None:
    """Insert rows by column position: the frame's columns take the target's names in order."""
    names = target_columns(spark, conn, table)
    if len(names) != len(df.columns):
        raise ValueError(f"{table} has {len(names)} columns, the rows have {len(df.columns)}")
    jdbc_append(df.toDF(*names), conn, table, batch_size, max_connections)


def update_statement(table: str, staging: str, key: list[str], columns: list[str], dialect: str) -> str:
    """One set-based UPDATE of ``columns`` from ``staging`` by ``key``; unknown keys do nothing."""
    if dialect == "mysql":
        on = " AND ".join(f"t.{k} = s.{k}" for k in key)
        sets = ", ".join(f"t.{c} = s.{c}" for c in columns)
        return f"UPDATE {table} t JOIN {staging} s ON {on} SET {sets}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in columns)
    return f"MERGE INTO {table} t USING {staging} s ON ({on}) WHEN MATCHED THEN UPDATE SET {sets}"


def delete_statement(table: str, staging: str, key: list[str]) -> str:
    """One set-based DELETE of the keys listed in ``staging``."""
    on = " AND ".join(f"{table}.{k} = s.{k}" for k in key)
    return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on})"


def _execute(spark: SparkSession, conn: Connection, *statements: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in conn.properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for sql in statements:
            statement.executeUpdate(sql)
        connection.commit()
    finally:
        connection.close()


def _stage(df: DataFrame, conn: Connection, batch_size: int) -> str:
    staging = f"stage_{uuid.uuid4().hex[:12]}"
    (df.write.format("jdbc").mode("overwrite").option("url", conn.url).option("dbtable", staging)
     .option("batchsize", str(batch_size)).options(**conn.properties).save())
    return staging


def jdbc_update(spark: SparkSession, df: DataFrame, conn: Connection, table: str, key: list[str],
                order: list[str] | None = None, batch_size: int = 1000) -> None:
    """Set every supplied column by key. Rows are first reduced to one per key (the greatest by
    ``order`` when given), staged in parallel, then applied with one statement."""
    rows = latest_per_key(df, key, order) if order else df.dropDuplicates(key)
    staging = _stage(rows, conn, batch_size)
    columns = [c for c in df.columns if c not in key]
    _execute(spark, conn, update_statement(table, staging, key, columns, conn.dialect),
             f"DROP TABLE {staging}")


def jdbc_delete(spark: SparkSession, keys: DataFrame, conn: Connection, table: str, key: list[str],
                batch_size: int = 1000) -> None:
    """Delete the rows whose key is listed; unknown keys do nothing."""
    staging = _stage(keys.select(*key).distinct(), conn, batch_size)
    _execute(spark, conn, delete_statement(table, staging, key), f"DROP TABLE {staging}")


def copy_jdbc_to_table(spark: SparkSession, conn: Connection, table: str, predicate: str,
                       target_root: str, key: list[str]) -> DataFrame:
    """Copy the rows passing ``predicate`` (pushed into the database query) into a keyed table."""
    return upsert_table(spark, target_root, read_jdbc(spark, conn, table, predicate=predicate), key)


def backfill_jdbc_column(spark: SparkSession, conn: Connection, source_table: str, order: str,
                         value: str, target_table: str, key: str, id_bounds: tuple[int, int],
                         num_partitions: int = 8) -> None:
    """Fill ``target_table.value`` from ``source_table`` picked cyclically by id, in the database."""
    source = read_jdbc(spark, conn, source_table, [order, value])
    target = read_jdbc(spark, conn, target_table, [key], partition_column=key,
                       lower=id_bounds[0], upper=id_bounds[1], num_partitions=num_partitions)
    picks = cyclic_lookup(target, source, key, order, value).select(key, F.col(value))
    jdbc_update(spark, picks, conn, target_table, [key])
