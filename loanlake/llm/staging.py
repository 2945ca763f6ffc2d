"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanlake.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, inside the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid4().hex}"


def new_name(name: str, table: DataFrame) -> str:
    """The name, with underscores added until no column of the table has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def staged(table: DataFrame, name: str) -> DataFrame:
    """The table written as Parquet and read back, so that later steps neither recompute it nor
    depend on the executors that made it."""
    path = new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
