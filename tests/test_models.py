"""Tests for model accuracy on held-out data, data leakage and robustness to edge cases."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import filterfalse, islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar import models
from tallystar.clock import TRAINING_CUTOFF
from tallystar.sources import open_source
from tests.support.comparison import (
    assert_matches_definition,
    run_sql_definition,
    collect_rows,
)
from tests.support.tables import make_header, make_line, write_source

# Model -> (key columns, prediction column, SQL definition of all non-prediction columns).
PREDICTIONS = {
    models.late_shipment_prediction: (
        ["OrderID"],
        "late_probability",
        "shipment_outcomes",
    ),
    models.missing_freight_estimate: (
        ["OrderID"],
        "estimated_freight",
        "freight_outcomes",
    ),
    models.customer_churn_prediction: (
        ["CustomerID"],
        "churn_probability",
        "churn_outcomes",
    ),
    models.category_revenue_forecast: (
        ["Categorie", "Mois"],
        "forecast",
        "forecast_outcomes",
    ),
    models.missing_category_prediction: (
        ["ProductID"],
        "predicted_category",
        "known_categories",
    ),
    models.customer_segments: (["CustomerID"], "segment", "customer_measures"),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(is_positive) - n_pos)
    )


@pytest.mark.parametrize("source", ["awkward", "example", "empty"])
@pytest.mark.parametrize("model", PREDICTIONS)
def test_every_eligible_row_gets_a_valid_prediction(spark, request, model, source):
    source_dir = request.getfixturevalue(source)
    _, prediction_col, definition_name = PREDICTIONS[model]
    result_df = model(spark, source_dir)
    assert_matches_definition(
        result_df.drop(prediction_col), definition_name, source_dir
    )
    values = [value for (value,) in collect_rows(result_df, prediction_col)]
    assert all(map(math.isfinite, values))
    if prediction_col.endswith("probability"):
        assert all(0 <= value <= 1 for value in values)


@pytest.mark.parametrize(
    ("model", "column", "other_value"),
    [
        (
            models.late_shipment_prediction,
            "ShippedDate",
            "OrderDate - INTERVAL 400 DAY",
        ),
        (models.missing_freight_estimate, "Freight", "12345"),
        (models.customer_churn_prediction, "CustomerID", "NULL"),
        (models.category_revenue_forecast, "Freight", "NULL"),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, small, model, column, other_value
):
    tables = open_source(spark, small)
    perturbed_col = F.expr(f"if(OrderDate >= '2024-01-01', {other_value}, {column})")
    perturbed_tables = tables.replacing(
        order_headers=tables.order_headers.withColumn(column, perturbed_col)
    )
    key_cols, prediction_col, _ = PREDICTIONS[model]
    baseline, perturbed = (
        {
            row[:-1]: row[-1]
            for row in collect_rows(model(spark, source), *key_cols, prediction_col)
        }
        for source in (tables, perturbed_tables)
    )
    assert baseline == pytest.approx(perturbed)


def test_late_shipment_model_meets_auc_and_brier_score_thresholds(spark, medium):
    scored = to_pandas(models.late_shipment_prediction(spark, medium)).dropna()
    labels = scored.is_late.astype(float)
    assert roc_auc(labels, scored.late_probability) > 0.9
    assert ((labels - scored.late_probability) ** 2).mean() < labels.var()


def test_freight_estimates_have_low_median_relative_error(spark, medium):
    scored = to_pandas(
        models.missing_freight_estimate(spark, medium).where("Freight > 0")
    )
    assert (
        scored.estimated_freight / scored.Freight.astype(float) - 1
    ).abs().median() < 0.3


def test_churn_model_has_high_auc_and_is_calibrated(spark, medium):
    scored = to_pandas(models.customer_churn_prediction(spark, medium))
    assert roc_auc(scored.churned, scored.churn_probability) > 0.9
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.1
    )


def test_forecast_beats_prior_year_monthly_average(spark, medium):
    averages = dict(run_sql_definition("naive_forecast", medium))
    forecasts = to_pandas(models.category_revenue_forecast(spark, medium))
    actual = forecasts.ChiffreAffaires.astype(float)
    naive_error = (actual - forecasts.Categorie.map(averages)).abs().sum()
    assert (actual - forecasts.forecast).abs().sum() < 0.8 * naive_error


def test_forecast_is_robust_to_date_and_quantity_outliers(spark, tmp_path):
    days = [
        datetime(1922, 5, 5),
        *(datetime(2022, 1, 1) + timedelta(offset) for offset in range(730)),
    ]
    source = write_source(
        tmp_path,
        products=[{"ProductID": 1}],
        order_headers=[
            make_header(order_id, OrderDate=day) for order_id, day in enumerate(days)
        ],
        order_details=[
            *(make_line(order_id, 1) for order_id in range(731)),
            make_line(400, 1, Quantity=32767),
        ],
    )
    forecasts = dict(
        collect_rows(
            models.category_revenue_forecast(spark, source), "Mois", "forecast"
        )
    )
    assert (forecasts[1], forecasts[2], forecasts[4]) == pytest.approx(
        (310, 280, 300), rel=0.07
    )


@pytest.mark.parametrize(
    "units_on",
    [
        pytest.param(lambda day: 10 if day.month == 4 else 1, id="tenfold April"),
        pytest.param(
            lambda day: 271 if (day.month, day.day) == (4, 9) else 1, id="yearly fair"
        ),
        pytest.param(lambda day: 5 * (day.month in (6, 7, 8)), id="summer only"),
        pytest.param(
            lambda day: 100 * 1.02 ** (day.year % 10 * 12 + day.month), id="growth"
        ),
        pytest.param(
            lambda day: (day.year, day.month) != (2023, 3), id="one closed month"
        ),
        pytest.param(lambda day: day.year == 2021, id="no longer sold"),
    ],
)
def test_forecast_captures_strong_seasonality_and_trends(spark, tmp_path, units_on):
    days = (datetime(2021, 1, 1) + timedelta(offset) for offset in range(1308))
    units_by_day = {day: round(units_on(day)) for day in days if units_on(day)}
    source = write_source(
        tmp_path,
        products=[{"ProductID": 1}],
        order_headers=[
            make_header(order_id, OrderDate=day)
            for order_id, day in enumerate(units_by_day)
        ],
        order_details=[
            make_line(order_id, 1, Quantity=n)
            for order_id, n in enumerate(units_by_day.values())
        ],
    )
    forecasts = to_pandas(models.category_revenue_forecast(spark, source))
    assert len(forecasts) == 7
    assert list(forecasts.forecast) == pytest.approx(
        list(map(float, forecasts.ChiffreAffaires)), 0.02, 1
    )


def test_category_prediction_meets_accuracy_threshold(spark, medium):
    labelled = to_pandas(models.missing_category_prediction(spark, medium)).dropna()
    assert (labelled.known_category == labelled.predicted_category).mean() > 0.75


@pytest.mark.parametrize("own_category", [1, 2, 3, None])
def test_product_label_does_not_leak_into_its_own_prediction(
    spark, tmp_path, own_category
):
    product_rows = [
        (" ODD tea ", own_category),
        ("Green Tea", 1),
        ("Rye Bread", 2),
        ("Flat Bread", 2),
    ]
    source = write_source(
        tmp_path,
        categories=[{"CategoryID": key, "CategoryName": "named"} for key in (1, 2, 3)],
        products=[
            {"ProductID": key, "ProductName": name, "CategoryID": category}
            for key, (name, category) in enumerate(product_rows)
        ],
    )
    predictions_df = models.missing_category_prediction(spark, source).where(
        "ProductID = 0"
    )
    assert collect_rows(predictions_df) == [(0, own_category, 1)]


def test_segments_are_compact_and_ordered_by_revenue(spark, medium):
    customers = to_pandas(models.customer_segments(spark, medium))
    log_features = np.log1p(customers.iloc[:, 1:4].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.ChiffreAffaires.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * scaled_features.size
    )


def test_five_distinct_feature_vectors_yield_five_segments_despite_duplicates(
    spark, tmp_path
):
    quantities = [1] * 200 + [2, 3, 4, 30000]
    source = write_source(
        tmp_path,
        customers=[{"CustomerID": str(key)} for key in range(len(quantities))],
        order_headers=[
            make_header(key, CustomerID=str(key)) for key in range(len(quantities))
        ],
        order_details=[
            make_line(key, 1, Quantity=units) for key, units in enumerate(quantities)
        ],
    )
    assert set(to_pandas(models.customer_segments(spark, source)).segment) == {
        0,
        1,
        2,
        3,
        4,
    }


def split_purchases_at_cutoff(source_dir):
    """Return pre-cutoff products by customer, and (customer, product) pairs from the cutoff on."""
    history, holdout = {}, set()
    for customer, product, bought_before, bought_after in run_sql_definition(
        "purchases_around_cutoff", source_dir
    ):
        if bought_before:
            history.setdefault(customer, set()).add(product)
        if bought_after:
            holdout.add((customer, product))
    return history, holdout


@pytest.mark.parametrize("source", ["small", "awkward", "example", "empty"])
def test_recommends_up_to_five_unpurchased_products_per_buyer(spark, request, source):
    source_dir = request.getfixturevalue(source)
    history, holdout = split_purchases_at_cutoff(source_dir)
    sold_products = set().union(*history.values())
    recommendations = {customer: {} for customer in history}
    for customer, rank, product, is_hit in collect_rows(
        models.product_recommendations(spark, source_dir)
    ):
        assert is_hit == ((customer, product) in holdout)
        recommendations[customer][product] = rank
    for customer, ranks in recommendations.items():
        candidates = sold_products - history[customer]
        assert set(ranks) <= candidates
        assert sorted(ranks.values()) == list(range(1, min(5, len(candidates)) + 1))


def test_recommendations_match_brute_force_rule_scoring(spark, tmp_path):
    rng = random.Random(3)
    orders = [
        (f"C{n % 25}", rng.sample(range(60), rng.randint(1, 4))) for n in range(90)
    ]
    orders += [
        ("BULK", [*range(3, 58), *range(100, 300)]),
        ("LONE", [400]),
        ("C0", [299, 500]),
    ]
    source = write_source(
        tmp_path,
        customers=[{"CustomerID": customer} for customer in dict(orders)],
        products=[{"ProductID": product} for product in range(501)],
        order_headers=[
            make_header(n, CustomerID=customer)
            for n, (customer, _) in enumerate(orders)
        ],
        order_details=[
            make_line(n, item)
            for n, (_, basket) in enumerate(orders)
            for item in basket
        ],
    )
    purchase_counts = Counter(
        (customer, item) for customer, basket in orders for item in basket
    )
    pair_counts = Counter(
        pair for _, basket in orders for pair in permutations(basket, 2)
    )
    item_counts = Counter(item for _, basket in orders for item in basket)
    buyer_counts = Counter(item for _, item in purchase_counts)
    expected = []
    for customer in dict(orders):
        weights = {
            p: n**2 / (item_counts[p] + 10)
            for (buyer, p), n in purchase_counts.items()
            if buyer == customer
        }
        ranked = sorted(
            (
                -max(weights[p] * pair_counts[p, candidate] for p in weights),
                -buyer_counts[candidate],
                candidate,
            )
            for candidate in item_counts.keys() - weights
        )
        expected += [
            (customer, n, candidate)
            for n, (*_, candidate) in enumerate(ranked[:5], start=1)
        ]
    result_df = models.product_recommendations(
        spark, source, cutoff=datetime(2025, 1, 1)
    )
    assert sorted(collect_rows(result_df.drop("bought_later"))) == sorted(expected)


def test_post_cutoff_purchases_do_not_leak_into_recommendations(spark, small):
    tables = open_source(spark, small)
    pre_cutoff_tables = tables.replacing(
        order_headers=tables.order_headers.where("year(OrderDate) < 2024")
    )
    baseline_rows, pre_cutoff_rows = (
        collect_rows(models.product_recommendations(spark, source).drop("bought_later"))
        for source in (tables, pre_cutoff_tables)
    )
    assert sorted(baseline_rows) == sorted(pre_cutoff_rows)


def test_recommendations_beat_popularity_baseline(spark, large):
    history, holdout = split_purchases_at_cutoff(large)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        (customer, product) in holdout
        for customer, products in history.items()
        for product in islice(filterfalse(products.__contains__, best_sellers), 5)
    )
    hits = models.product_recommendations(spark, large).where("bought_later").count()
    assert hits > 1.5 * baseline_hits


def test_lifetime_value_model_beats_recent_revenue_baseline(spark, large):
    revenues = run_sql_definition("revenue_around_cutoff", large)
    predictions = to_pandas(
        models.customer_lifetime_value(spark, large, TRAINING_CUTOFF, 30)
    )
    actual = predictions.CustomerID.map(
        {key: after for key, _, after in revenues}
    ).fillna(0)
    baseline = predictions.CustomerID.map(
        {key: before for key, before, _ in revenues}
    ).fillna(0)
    assert (actual - predictions.horizon_revenue).abs().sum() < (
        actual - baseline
    ).abs().sum()
    assert predictions.horizon_revenue.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert predictions.lifetime_value.is_monotonic_decreasing


@pytest.mark.parametrize("source", ["awkward", "example", "empty"])
def test_lifetime_values_and_anomaly_scores_are_finite_on_edge_cases(
    spark, request, source
):
    source_dir = request.getfixturevalue(source)
    predictions = to_pandas(models.customer_lifetime_value(spark, source_dir))
    assert predictions.active_probability.between(0, 1).all()
    assert np.isfinite(predictions.lifetime_value).all()
    anomalies = to_pandas(models.revenue_anomaly_detection(spark, source_dir))
    assert np.isfinite(anomalies.score).all()
