"""Inputs shared by the jobs: the landed line tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import MSA_LOOKUP_COLUMNS, ORIGINATION_FEEDS, PERFORMANCE_FEEDS, Feed
from ..operators.contract import build_loan_contract, contract_rows
from ..operators.performance import build_loan_performance
from ..sources.lines import read_line_table


def origination_lines(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_line_table(spark, data_dir, feed) for feed in ORIGINATION_FEEDS}


def performance_lines(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_line_table(spark, data_dir, feed) for feed in PERFORMANCE_FEEDS}


def contracts_before_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified contract rows with raw credit scores (for reports that never use scores)."""
    return contract_rows(origination_lines(spark, data_dir))


def loan_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_loan_contract(origination_lines(spark, data_dir))


def loan_performance(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return build_loan_performance(performance_lines(spark, data_dir), keep=keep)


def msa_lookup(spark: SparkSession, data_dir: str, table: str = "msa_county_map") -> DataFrame:
    """The raw metro-area to county lookup: eleven text columns as received."""
    schema = ", ".join(f"{name} string" for name in MSA_LOOKUP_COLUMNS)
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
