"""Publishing tables: Parquet folders, catalog tables and JDBC databases.

Every write replaces what it targets (never appends) and lets errors
propagate. Connection details and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on parallel database connections when the caller gives none.
DEFAULT_JDBC_PARTITIONS = 8


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at `path` with `df`."""
    df.write.mode("overwrite").parquet(path)


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a published Parquet table in full; with `schema`, its declared names and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` that were written to the end, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = []
    for status in fs.listStatus(folder):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(status.getPath().getName())
    return names


def write_catalog_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a table in the session catalog (optionally stored at `path`)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def write_jdbc_overwrite(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                         num_partitions: int = DEFAULT_JDBC_PARTITIONS,
                         column_types: str | None = None) -> None:
    """Replace a database table with `df`, written over at most `num_partitions` connections.

    `options` carries driver, user, password and the like. With
    `column_types` (a DDL list such as "avg_interest_rate DECIMAL(18,6)") the
    table is created with those declared types.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("numPartitions", str(num_partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc_table(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = DEFAULT_JDBC_PARTITIONS) -> DataFrame:
    """Read a database table in full, split on a numeric column when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select `schema`'s columns in order, cast to its types (for typed writes).

    A value that its declared type cannot hold becomes null.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_declared_parquet(df: DataFrame, schema: T.StructType, path: str) -> None:
    """One typed write: the declared names and types are what the table stores."""
    write_parquet_table(conform_to(df, schema), path)


def write_partitioned(df: DataFrame, path: str, partition_columns: list[str]) -> None:
    """Write Parquet partitioned by `partition_columns`, replacing only the partitions written.

    Rows are first rebalanced on the partition columns (Spark's REBALANCE
    hint): each partition folder is written by few tasks, so the file count
    stays bounded, and adaptive execution splits a partition holding a large
    share of the rows across several tasks by size and merges small ones, so
    a hot year neither lands in one task nor leaves thousands of tiny files.
    """
    balanced = df.hint("rebalance", *partition_columns)
    (balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_columns).parquet(path))


def write_text_partitioned(df: DataFrame, path: str, partition_columns: list[str], value_column: str = "line") -> None:
    """Write one text column under partition folders, replacing only the folders written.

    Lines are separated by '\\n' only, matching how landed text is read.
    """
    (df.select(value_column, *partition_columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
     .partitionBy(*partition_columns).text(path))
