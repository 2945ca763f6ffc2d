"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlake.functions.values import MM_SLASH_YYYY_TEXT, YYYYMM_TEXT
from loanlake.plans import performance
from loanlake.feeds import FANNIE_PERFORMANCE, FREDDIE_ORIGINATION, FREDDIE_PERFORMANCE
from loanlake.operators import analytics
from loanlake.operators.contract import build_loan_contract
from loanlake.operators.performance import build_loan_performance

# Made-up lines in the two performance layouts and the Freddie origination layout.
FREDDIE_LINE = "F1|200512|198000.50|0|10|350|||||5.5|0||||||||||||||"
FANNIE_LINE = "N1|12/2005|SERVICER A|5.0|197500.25|10|350||02/2035|10740|0||||||||||||||||500||||"
ORIGINATION_LINE = "700|200503|N|203502||25|||85|35|200000|80|5.5|R||FRM|NY||01000|F1|P|360||SELLER||"


def _many_splits(spark, line: str, rows: int = 4000):
    parts = spark.sparkContext.defaultParallelism * 2
    return spark.range(0, rows, numPartitions=parts).select(
        F.lit("x.txt").alias("file_name"), F.lit("2006-01-01 00:00:00").cast("timestamp").alias("landed_at"),
        F.lit(line).alias("line"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_building_the_performance_table_does_not_shuffle(spark):
    df = build_loan_performance({FREDDIE_PERFORMANCE: _many_splits(spark, FREDDIE_LINE),
                                 FANNIE_PERFORMANCE: _many_splits(spark, FANNIE_LINE)})
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_imputation_broadcasts_only_the_medians(spark):
    df = build_loan_contract({FREDDIE_ORIGINATION: _many_splits(spark, ORIGINATION_LINE)})
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_distinct_counts_combine_before_shuffling(spark):
    rows = build_loan_performance({FANNIE_PERFORMANCE: _many_splits(spark, FANNIE_LINE)})
    rows = rows.withColumn("servicer_name", F.lit("SERVICER A"))
    plan = _plan(analytics.servicer_balance_by_month(rows))
    first_exchange = plan.rfind("Exchange")
    assert "partial_" in plan[first_exchange:]
    assert "Expand" not in plan


def test_monthly_table_is_built_without_a_shuffle(spark, sf_dir):
    plan = performance.build_loan_performance(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_odd_months_and_ages(spark):
    # Month texts and loan ages made up for the test: an early year and a trailing carriage return.
    row = spark.createDataFrame([("099912", "199901\r", "12/0999", "01/1999\n")], "a string, b string, c string, d string")
    assert row.select(row.a.rlike(YYYYMM_TEXT), row.b.rlike(YYYYMM_TEXT), row.c.rlike(MM_SLASH_YYYY_TEXT),
                      row.d.rlike(MM_SLASH_YYYY_TEXT)).first()[:] == (True, False, True, False)
