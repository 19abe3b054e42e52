"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from tillwise import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.discover_jobs().keys()
        and "quintile" in descriptions["price_list"]
    )


def test_run_writes_exports_and_result(spark, small_dir, tmp_path):
    path_args = [
        "--data",
        small_dir,
        "--output",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/rows",
    ]
    cli.main(["run", "score_customers", *path_args])
    assert (
        spark.read.parquet(f"{tmp_path}/out/scores").count()
        == spark.read.parquet(f"{tmp_path}/rows").count()
        > 0
    )


def test_rejects_output_dir_for_job_without_exports(small_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["run", "price_list", "--data", small_dir, "--output", str(tmp_path)])


def test_job_parameters_are_parsed_as_declared_types(spark, small_dir, tmp_path):
    param_args = [
        "--set",
        "kind=customer",
        "--set",
        "as_of=2011-06-01",
        "--set",
        "months=1",
    ]
    cli.main(
        [
            "run",
            "order_drill_down",
            "--data",
            small_dir,
            "--result",
            f"{tmp_path}/rows",
            *param_args,
        ]
    )
    months = (
        spark.read.parquet(f"{tmp_path}/rows")
        .selectExpr("kind", "month(invoice_ts)")
        .collect()
    )
    assert months and set(months) <= {("customer", 4), ("customer", 5)}
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "order_drill_down", "--data", small_dir, "--set", "colour=red"]
        )
