"""Tests for physical plan properties that matter at scale, and for scratch storage handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillwise import scratch
from tillwise.concurrency import run_concurrently
from tillwise.operators.invoices import (
    build_invoices,
    enrich_ledger,
    compute_invoice_totals,
    filter_trailing_window,
)
from tillwise.operators.joins import find_skewed_keys
from tillwise.plans import lines, reports
from tillwise.sources.files import exists
from tillwise.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch) -> list[str]:
    """Capture the plans of intermediate DataFrames that a job writes or checkpoints before returning."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: plans.append(plan_of(df)) or write(df))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    return plans


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_dir, plan_of):
    plan = plan_of(lines.clean_order_lines(spark, small_dir))
    assert (
        "EqualTo(country,United Kingdom)" in plan
        and "GreaterThanOrEqual(unit_price" in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_trailing_window_pushes_down_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(
        filter_trailing_window(read_table(spark, small_dir, "saved_invoices")).select(
            "customer_id"
        )
    )
    assert "GreaterThan(invoice_ts" in plan
    assert "ReadSchema: struct<invoice_ts:timestamp_ntz,customer_id:bigint>" in plan


def test_build_invoices_shuffles_lines_once_across_all_stages(
    spark, small_dir, plan_of, stored_plans
):
    plan = plan_of(build_invoices(read_table(spark, small_dir, "order_lines")))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "Sort" not in plan
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join(stored_plans)
    )
    assert shuffle_inputs and not re.search(
        "invoice_no|quantity|description", "".join(shuffle_inputs)
    )


def test_skewed_invoice_lines_are_spread_across_partitions(spark, small_dir, plan_of):
    replicated_df = read_table(spark, small_dir, "order_lines").withColumn(
        "copy", F.expr("explode(sequence(1, 9))")
    )
    skewed_df = replicated_df.withColumn(
        "invoice_no", F.expr("if(copy <= 3, 'huge', invoice_no)")
    )
    assert find_skewed_keys(skewed_df, "invoice_no") == ["huge"]
    assert re.search(
        r"hashpartitioning\(invoice_no#\d+, stock_code",
        plan_of(compute_invoice_totals(skewed_df)),
    )


def test_distinct_counts_shuffle_only_sketches(spark, small_dir, plan_of):
    plan = plan_of(reports.approx_distinct_counts(spark, small_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(shuffle_inputs) == 2 and not re.search(
        "customer_id|invoice_no|stock_code", "".join(shuffle_inputs)
    )
    assert "description" not in plan


def test_order_gap_window_runs_on_daily_aggregates(spark, small_dir, plan_of):
    plan = plan_of(enrich_ledger(read_table(spark, small_dir, "saved_invoices")))
    assert re.findall(r"windowspecdefinition\((\w+)#\w+, (\w+)", plan) == [
        ("customer_id", "closing_ts")
    ]


def test_releasing_steps_deletes_only_scratch_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.releasing_steps(spark):
        (inner_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        assert inner_df.count() == 3
    assert outer_df.count() == 3 and not any(
        exists(spark, path) for path in inner_df.inputFiles()
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert scratch.new_scratch_path(session, "step").startswith(f"{tmp_path}/tillwise-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
