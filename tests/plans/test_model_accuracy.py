"""Tests for model accuracy on held-out data, against the simple baselines the models must beat."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd

from shelfwright.plans.models.cancellations import order_cancel_risk
from shelfwright.plans.models.categories import product_category_model
from shelfwright.plans.models.demand import sku_demand_forecast
from shelfwright.plans.models.places import recipient_address_matching
from shelfwright.plans.models.recommendations import product_recommendations
from shelfwright.plans.models.segments import RFM_COLUMNS, customer_segments
from shelfwright.plans.models.shipping import shipping_charge_model
from tests.support.comparison import collect_rows, run_duckdb_query

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, sku, o.created_at < '2024-06-01' AS in_training
    FROM sales_order o JOIN sales_order_item ON order_id = entity_id
    WHERE product_type = 'simple' AND state IS DISTINCT FROM 'canceled'
        AND customer_id IS NOT NULL AND sku IS NOT NULL
"""
LAST_WEEK_SQL = """
    SELECT sku, sum(qty_ordered)::DOUBLE AS units FROM sales_order_item
    WHERE product_type = 'simple' AND qty_ordered > 0
        AND date_trunc('week', created_at) = '2024-05-27'
    GROUP BY sku
"""
MEAN_CHARGE_SQL = """
    SELECT entity_id AS order_id,
        avg(base_shipping_amount) FILTER (created_at < '2024-06-01')
            OVER (PARTITION BY shipping_description) AS mean_charge
    FROM sales_order
    WHERE shipping_description IS NOT NULL AND weight + base_shipping_amount IS NOT NULL
    QUALIFY created_at >= '2024-06-01'
"""
HOUSEHOLDS_SQL = """
    SELECT entity_id AS address_id, lastname, street,
        lower(concat_ws(' ', firstname, lastname, split_part(street, ' ', 1), city)) AS home
    FROM sales_order_address
    WHERE address_type = 'shipping' AND firstname || lastname || street || city IS NOT NULL
"""


def table(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows)


def test_demand_forecast_beats_naive_last_week_baseline(
    adaptive_spark, large_sample_dir
):
    result = table(collect_rows(sku_demand_forecast(adaptive_spark, large_sample_dir)))
    last_week_units = (
        table(run_duckdb_query(LAST_WEEK_SQL, large_sample_dir)).set_index("sku").units
    )
    actual = result.actual_units.astype(float)
    baseline = result.sku.map(last_week_units).fillna(0)
    assert (result.forecast_units - actual).abs().sum() <= 0.8 * (
        baseline - actual
    ).abs().sum()
    assert 0.85 <= result.forecast_units.sum() / actual.sum() <= 1.15


def test_recommendations_beat_popularity_baseline(adaptive_spark, large_sample_dir):
    train_skus_by_customer = defaultdict(set)
    holdout_purchases = set()
    for customer, sku, in_training in map(
        dict.values, run_duckdb_query(PURCHASES_SQL, large_sample_dir)
    ):
        if in_training:
            train_skus_by_customer[customer].add(sku)
        else:
            holdout_purchases.add((customer, sku))
    buyer_counts = Counter(
        sku for skus in train_skus_by_customer.values() for sku in skus
    )
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        (customer, sku)
        for customer, skus in train_skus_by_customer.items()
        for sku in islice((sku for sku in ranked_skus if sku not in skus), 10)
    }
    result = collect_rows(product_recommendations(adaptive_spark, large_sample_dir))
    recommended = {(row["customer_id"], row["sku"]) for row in result}
    assert len(result) == len(recommended) == len(baseline)
    assert all(
        sku in buyer_counts and sku not in train_skus_by_customer[customer]
        for customer, sku in recommended
    )
    assert len(recommended & holdout_purchases) > 1.2 * len(
        baseline & holdout_purchases
    )


def test_cancel_risk_meets_roc_auc_threshold(adaptive_spark, large_sample_dir):
    labelled = table(
        collect_rows(order_cancel_risk(adaptive_spark, large_sample_dir))
    ).dropna()
    is_canceled = labelled.canceled.astype(bool)
    mean_rank = labelled.risk.rank()[is_canceled].mean()
    roc_auc = (mean_rank - (is_canceled.sum() + 1) / 2) / (~is_canceled).sum()
    assert roc_auc >= 0.7


def test_shipping_model_beats_per_service_mean_baseline(
    adaptive_spark, large_sample_dir
):
    result = table(
        collect_rows(shipping_charge_model(adaptive_spark, large_sample_dir))
    )
    merged = result.merge(
        table(run_duckdb_query(MEAN_CHARGE_SQL, large_sample_dir)), how="outer"
    )
    actual = merged.charged.astype(float)
    assert merged.notna().all(axis=None)
    errors = merged[["expected_charge", "mean_charge"]].sub(actual, axis=0).abs().sum()
    assert errors.expected_charge <= 0.5 * errors.mean_charge


def test_category_model_meets_accuracy_threshold(adaptive_spark, large_sample_dir):
    labelled = table(
        collect_rows(product_category_model(adaptive_spark, large_sample_dir))
    ).dropna()
    assert (labelled.predicted_category == labelled.listed_category).mean() >= 0.75


def test_segments_explain_most_rfm_variance(adaptive_spark, large_sample_dir):
    customers = table(collect_rows(customer_segments(adaptive_spark, large_sample_dir)))
    log_features = np.log1p(customers[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    clusters = scaled_features.groupby(customers.segment)
    assert (
        (scaled_features - clusters.transform("mean")) ** 2
    ).to_numpy().sum() <= 0.35 * scaled_features.size
    assert list(clusters.spend.mean().sort_values().index) == [0, 1, 2, 3, 4]


def test_address_matching_merges_street_variants_and_separates_households(
    adaptive_spark, large_sample_dir
):
    places_df = recipient_address_matching(adaptive_spark, large_sample_dir)
    addresses = table(run_duckdb_query(HOUSEHOLDS_SQL, large_sample_dir)).merge(
        table(collect_rows(places_df.select("address_id", "place_id")))
    )
    counts_by_household = addresses.groupby("home")[["street", "place_id"]].nunique()
    assert (
        counts_by_household[counts_by_household.street > 1].place_id == 1
    ).mean() >= 0.95
    assert (addresses.groupby("place_id").lastname.nunique() == 1).mean() >= 0.98
