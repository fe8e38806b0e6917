"""Tests for anomaly detection on synthetic time series, each with its own country and category."""

import random
from datetime import date, datetime, timedelta

import pytest

from tallystar.models import revenue_anomaly_detection
from tests.support.comparison import collect_rows
from tests.support.tables import make_header, make_line, write_source

YEAR_DATES = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
MAY_DATES = [day for day in YEAR_DATES if day.month == 5]
SPIKE = date(2023, 2, 15)
OUTAGE = date(2023, 3, 22)


def make_series_with_anomalies():
    """Return each customer's daily order quantities, keyed by series name."""
    rng = random.Random(6)

    def make_baseline(
        days=YEAR_DATES, closed_days=(), daily_units=100, weekend_factor=0.2
    ):
        mean_units = {
            day: daily_units * (weekend_factor if day.weekday() >= 5 else 1)
            for day in days
        }
        open_days = (day for day in days if day not in closed_days)
        return {
            day: round(mean_units[day] * rng.uniform(0.9, 1.1)) for day in open_days
        }

    return {
        "one day": [make_baseline(closed_days=[OUTAGE]), {SPIKE: 900}],
        "twenty days": [make_baseline(closed_days=MAY_DATES[:20])],
        "whole month": [make_baseline(closed_days=MAY_DATES)],
        "second buyer": [
            make_baseline(daily_units=300),
            make_baseline(closed_days=MAY_DATES, daily_units=280),
            make_baseline(daily_units=20),
        ],
        "ten days": [
            make_baseline(YEAR_DATES[-10:], weekend_factor=1),
            {YEAR_DATES[-4]: 900},
        ],
        "sparse": [{day: rng.randint(5, 20) for day in rng.sample(YEAR_DATES, 14)}],
        "single sale": [{SPIKE: 7}],
        "every other day or so": [dict.fromkeys(rng.sample(YEAR_DATES, 220), 10)],
        "closed on Sundays": [make_baseline(closed_days=YEAR_DATES[::7])],
        "opened in autumn": [make_baseline(YEAR_DATES[270:])],
    }


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    """Return the detected anomalies as (day, direction, customer index), keyed by series name."""
    series = make_series_with_anomalies()
    customers = [
        (category_id, name, 10 * category_id + customer_index, units)
        for category_id, name in enumerate(series)
        for customer_index, units in enumerate(series[name])
    ]
    sales = [(key, day, n) for *_, key, units in customers for day, n in units.items()]
    source = write_source(
        tmp_path_factory.mktemp("anomalies"),
        categories=[
            {"CategoryID": key, "CategoryName": name} for key, name in enumerate(series)
        ],
        customers=[
            {"CustomerID": str(key), "Country": name} for _, name, key, _ in customers
        ],
        products=[
            {"ProductID": key, "CategoryID": category_id}
            for category_id, _, key, _ in customers
        ],
        order_headers=[
            make_header(
                order_id,
                CustomerID=str(key),
                OrderDate=datetime.fromordinal(day.toordinal()),
            )
            for order_id, (key, day, _) in enumerate(sales)
        ],
        order_details=[
            make_line(order_id, key, Quantity=n)
            for order_id, (key, _, n) in enumerate(sales)
        ],
    )
    anomalies = {name: [] for name in series}
    result_df = revenue_anomaly_detection(spark, source).orderBy("order_day")
    columns = "Pays", "order_day", "direction", "CustomerID", "ProductID"
    for name, day, direction, customer_id, product_id in collect_rows(
        result_df, *columns
    ):
        assert int(customer_id) == product_id
        anomalies[name].append((day, direction, product_id % 10))
    return anomalies


def test_flags_single_day_anomalies_but_not_weekend_seasonality(found):
    assert found["one day"] == [(SPIKE, "spike", 1), (OUTAGE, "drop", 0)]


@pytest.mark.parametrize(
    ("name", "days"), [("twenty days", MAY_DATES[:20]), ("whole month", MAY_DATES)]
)
def test_flags_every_day_of_long_outage_without_false_positives(found, name, days):
    assert found[name] == [(day, "drop", 0) for day in days]


def test_attributes_drop_to_inactive_customer(found):
    assert set(found["second buyer"]) <= {(day, "drop", 1) for day in MAY_DATES}
    assert set(found["second buyer"]) >= {
        (day, "drop", 1) for day in MAY_DATES if day.weekday() < 5
    }


def test_detects_spike_in_ten_day_series(found):
    assert found["ten days"] == [(YEAR_DATES[-4], "spike", 1)]


@pytest.mark.parametrize(
    "name",
    [
        "sparse",
        "single sale",
        "every other day or so",
        "closed on Sundays",
        "opened in autumn",
    ],
)
def test_normal_days_are_not_flagged(found, name):
    assert found[name] == []
