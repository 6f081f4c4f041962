"""Compare approximate aggregates with exact results, and evaluate models on holdout data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from millbook import Sources
from millbook.models.demand import demand_forecast_model
from millbook.models.freight import freight_cost_model
from millbook.models.lots import lot_failure_model
from millbook.reports.logistics.fulfilment import approx_invoice_lag
from millbook.reports.sales.results import approx_customer_reach
from tests.support import assert_same_table, collect_rows, run_sql


@pytest.fixture(params=["sf0.1", "messy"])
def folder(request, data_dir, messy):
    return messy if request.param == "messy" else str(data_dir / request.param)


def test_customer_reach_is_close_to_the_exact_count(spark, folder):
    exact = run_sql(
        """SELECT industry, grain, period_start, count(*) AS line_count, count(DISTINCT party_id) AS customers
           FROM (SELECT industry, party_id, unnest(['MONTH', 'YEAR', 'ALL']) AS grain,
                        unnest([date_trunc('month', created_at), date_trunc('year', created_at), NULL])::DATE
                            AS period_start
                 FROM document_lines JOIN item_master USING (item_code)
                 WHERE kind = 'NOTE' AND order_type = 'V' AND party_id IS NOT NULL AND created_at IS NOT NULL)
           GROUP BY ALL""",
        folder,
    )
    estimate = approx_customer_reach(spark, folder).toArrow()
    assert_same_table(
        estimate.drop_columns("customers"), exact.drop_columns("customers")
    )
    sort_keys = [(name, "ascending") for name in exact.column_names[:3]]
    approx_counts, exact_counts = (
        table.sort_by(sort_keys)["customers"].to_numpy() for table in (estimate, exact)
    )
    assert np.all(
        np.abs(approx_counts - exact_counts) <= np.maximum(0.05 * exact_counts, 2)
    )


def test_invoice_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = run_sql(
        """SELECT date_trunc('month', shipped)::DATE AS month_start,
                  list_sort(list(epoch(billed - shipped) / 3600)) AS lags
           FROM (SELECT min(created_at) FILTER (kind = 'NOTE') AS shipped,
                        max(created_at) FILTER (kind = 'INVOICE') AS billed
                 FROM document_lines WHERE order_type = 'V' AND note_no IS NOT NULL GROUP BY order_no, note_no)
           WHERE billed - shipped IS NOT NULL GROUP BY ROLLUP (month_start)""",
        folder,
    )
    lags_by_month = {row["month_start"]: row["lags"] for row in exact.to_pylist()}
    estimates = approx_invoice_lag(spark, folder).collect()
    assert {row.month_start: row.shipments for row in estimates} == {
        month: len(lags) for month, lags in lags_by_month.items()
    }
    for row in estimates:
        lags = lags_by_month[row.month_start]
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] - 1e-9 <= value <= lags[max_rank - 1] + 1e-9


def test_demand_forecast_has_valid_predictions_for_every_item_with_history(
    spark, folder
):
    expected = run_sql(
        """WITH sales AS (FROM monthly_figures JOIN item_master USING (item_code) WHERE kind = 'SALE')
           SELECT item_code, month_start,
                  coalesce(sum(quantity) FILTER (date_trunc('month', month_date) = month_start), 0)::DECIMAL(28, 4)
                      AS actual,
                  coalesce(sum(quantity) FILTER (month_date BETWEEN '2024-09-01' AND '2025-02-28'), 0) / 6 AS baseline
           FROM (SELECT *, unnest(['2025-03-01', '2025-04-01', '2025-05-01'])::DATE AS month_start FROM sales)
           GROUP BY 1, 2 HAVING min(month_date) < '2025-03-01'""",
        folder,
    )
    result = demand_forecast_model(spark, folder).toArrow()
    assert_same_table(result.drop_columns("predicted"), expected)
    assert all(0 <= value < math.inf for value in result["predicted"].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_demand_forecast_outperforms_trailing_mean_baseline(spark, data_dir, scale):
    forecast_df = demand_forecast_model(spark, str(data_dir / scale))
    model_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(predicted - actual))", "sum(abs(baseline - actual))"
    ).first()
    assert model_error < 0.7 * baseline_error


def test_demand_forecast_learns_class_seasonality_and_predicts_zero_for_discontinued_items(
    spark, extracts
):
    months = [f"{2024 + m // 12}-{m % 12 + 1:02d}-15" for m in range(14)]
    months_by_item = {f"old{n}": months for n in range(10)} | {
        "new": months[8:],
        "discontinued": months[:4],
    }
    sales = [
        {
            "kind": "SALE",
            "item_code": item,
            "month_date": month,
            "quantity": 300 if "-04-" in month else 100,
        }
        for item, sales_months in months_by_item.items()
        for month in sales_months
    ]
    source_dir = extracts(
        monthly_figures=sales,
        item_master=[{"item_code": item, "class1": "C"} for item in months_by_item],
    )
    rows = collect_rows(
        demand_forecast_model(spark, source_dir),
        "item_code",
        "month_start",
        "predicted",
    )
    predicted = {(item, month): units for item, month, units in rows}
    assert predicted["new", "2025-03-01"] == pytest.approx(100, rel=0.1)
    assert predicted["new", "2025-04-01"] == pytest.approx(300, rel=0.1)
    assert predicted["discontinued", "2025-04-01"] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_freight_model_outperforms_median_cost_baseline(spark, data_dir, scale):
    source_dir = str(data_dir / scale)
    training_sql = (
        "FROM delivery_lines WHERE charge_type = 'NET' AND delivered_on < '2025-03-01'"
    )
    median = run_sql(
        f"SELECT median(allocated_cost::DOUBLE) {training_sql}", source_dir
    )[0][0].as_py()
    mae_exprs = (
        avg(F.abs(col("allocated_cost") - prediction))
        for prediction in (col("predicted_cost"), median)
    )
    model_error, baseline_error = (
        freight_cost_model(spark, source_dir).select(*mae_exprs).first()
    )
    assert model_error < 0.4 * baseline_error


def test_lot_model_meets_minimum_auc(spark, data_dir):
    lots = lot_failure_model(spark, str(data_dir / "sf0.1")).toPandas()
    failed_scores = lots.risk[lots.failed].to_numpy()
    passed_scores = lots.risk[~lots.failed].to_numpy()
    assert (
        np.mean(np.sign(failed_scores[:, None] - passed_scores[None, :])) / 2 + 0.5
        >= 0.6
    )


def test_every_holdout_row_is_scored_despite_missing_values(spark, messy):
    freight = freight_cost_model(spark, messy).toArrow()
    holdout_lines_sql = (
        "FROM delivery_lines WHERE charge_type = 'NET' AND delivered_on >= '2025-03-01'"
    )
    expected = run_sql(
        f"SELECT DISTINCT delivery_line_id, allocated_cost {holdout_lines_sql}", messy
    )
    assert_same_table(freight.drop_columns("predicted_cost"), expected)
    assert all(0 <= cost < math.inf for cost in freight["predicted_cost"].to_pylist())

    lots = lot_failure_model(spark, messy).toArrow()
    holdout_lots_sql = """FROM request_lines WHERE kind = 'INSPECTION' AND is_active AND status = 'COMPLETE'
                    AND outcome IN ('OK', 'NG') AND created_at >= '2025-03-01'"""
    expected = run_sql(
        f"SELECT line_id, outcome = 'NG' AS failed {holdout_lots_sql}", messy
    )
    assert_same_table(lots.drop_columns("risk"), expected)
    assert all(0 <= risk <= 1 for risk in lots["risk"].to_pylist())


@pytest.mark.parametrize(
    ("model", "source", "dated_by", "label", "changed_to"),
    [
        (demand_forecast_model, "monthly_figures", "month_date", "quantity", 7),
        (freight_cost_model, "delivery_lines", "delivered_on", "allocated_cost", 7),
        (lot_failure_model, "request_lines", "created_at", "outcome", "NG"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample, model, source, dated_by, label, changed_to
):
    sources = Sources(spark, sample)
    is_labeled_holdout = (col(dated_by) >= "2025-03-01") & col(label).isNotNull()
    relabeled_df = sources.read(source).withColumn(
        label, when(is_labeled_holdout, changed_to).otherwise(col(label))
    )
    results = (
        model(spark, inputs)
        for inputs in (sources, sources.rebound(**{source: relabeled_df}))
    )
    assert_same_table(
        *(
            result.drop("actual", "allocated_cost", "failed").toArrow()
            for result in results
        )
    )


@pytest.mark.parametrize("costs", [[], [0, 0], [500], [500, 500, 500]])
def test_freight_model_handles_small_or_constant_training_sets(spark, extracts, costs):
    rng = random.Random(1)
    line = {"charge_type": "NET", "delivered_on": "2025-01-01", "distance_km": 10}
    training_rows = [
        {**line, "allocated_cost": cost, "volume_m3": rng.randint(1, 9)}
        for cost in costs
    ]
    source_dir = extracts(
        delivery_lines=[
            *training_rows,
            {"charge_type": "NET", "delivered_on": "2025-03-01"},
        ]
    )
    [(predicted,)] = collect_rows(
        freight_cost_model(spark, source_dir), "predicted_cost"
    )
    assert predicted == pytest.approx(costs[0] if costs else 0, rel=0.01)


@pytest.mark.parametrize(
    ("outcomes", "risk"), [([], 0.5), (["OK", "OK"], 0.25), (["NG", "NG"], 0.75)]
)
def test_lot_model_falls_back_to_a_smoothed_rate(spark, extracts, outcomes, risk):
    lot = {"kind": "INSPECTION", "is_active": True, "status": "COMPLETE"}
    training_rows = [
        {**lot, "line_id": n, "created_at": "2025-01-01", "outcome": value}
        for n, value in enumerate(outcomes)
    ]
    source_dir = extracts(
        request_lines=[
            *training_rows,
            {**lot, "line_id": 9, "created_at": "2025-03-01", "outcome": "OK"},
        ]
    )
    assert collect_rows(lot_failure_model(spark, source_dir)) == [(9, False, risk)]
