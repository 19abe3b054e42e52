"""Helpers for generating synthetic invoices and capturing the query plans of materialized DataFrames."""

import pytest
from pyspark.sql import DataFrame

from tillwise.schemas import INVOICES_SCHEMA, MONEY_TYPE, conform_to_schema
from tillwise.scratch import materialize


def make_stored_invoices(spark, step: str = "1234.5679") -> DataFrame:
    """Materialize 60 daily invoices for six customers, with positive and negative multiples of ``step`` as amounts."""
    money_columns = [
        name for name, dtype in INVOICES_SCHEMA.items() if dtype == MONEY_TYPE
    ]
    df = spark.range(60, numPartitions=1).selectExpr(
        "string(id) AS invoice_no",
        "TIMESTAMP_NTZ '2011-01-01 10:00:00' + make_dt_interval(int(id)) AS invoice_ts",
        "id % 6 AS customer_id",
        *[
            f"int((id + {index}) % 7 - 2) * {step}BD AS {name}"
            for index, name in enumerate(money_columns)
        ],
    )
    return materialize(conform_to_schema(df, INVOICES_SCHEMA))


def capture_logical_plans(spark, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the optimized logical plan of every DataFrame subsequently written or checkpointed."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans
