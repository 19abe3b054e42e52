"""Profiles used for classifier training and inference aggregate monetary amounts as fixed-point integer units."""

from tests.scale.invoices import make_stored_invoices, capture_logical_plans
from tillwise.ml import score_models
from tillwise.ml.ensembles import Ensemble
from tillwise.ml.inputs import Scaling
from tillwise.operators.invoices import get_latest_invoice_ts
from tillwise.schemas import SCORE_COLUMNS


def make_constant_models(invoices_df) -> score_models.ScoreModels:
    scaling = Scaling(["spent_sum"], [0.0], [1.0])
    return score_models.ScoreModels(
        dict.fromkeys(SCORE_COLUMNS, Ensemble([1])),
        scaling,
        get_latest_invoice_ts(invoices_df),
    )


def test_predict_for_requests_sums_money_as_integer_units(spark, monkeypatch):
    invoices_df = make_stored_invoices(spark)
    plans = capture_logical_plans(spark, monkeypatch)
    requests_df = spark.range(1).selectExpr("id AS file_no", "id AS customer_id")
    (prediction,) = score_models.predict_for_requests(
        requests_df, invoices_df, make_constant_models(invoices_df)
    ).collect()
    assert prediction.spent_sum == sum(
        row.total for row in invoices_df.filter("customer_id = 0").collect()
    )
    assert any("sum(spent_units" in plan for plan in plans)
