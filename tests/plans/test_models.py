"""Model tests on small and edge-case inputs. All names and addresses are synthetic."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest

from shelfwright.operators.graphs import cluster_by_shared_values
from shelfwright.plans.models.anomalies import (
    order_anomaly_scores,
    rank_by_anomaly_score,
)
from shelfwright.plans.models.cancellations import order_cancel_risk, score_new_orders
from shelfwright.plans.models.categories import product_category_model
from shelfwright.plans.models.demand import sku_demand_forecast
from shelfwright.plans.models.places import recipient_address_matching
from shelfwright.plans.models.recommendations import (
    product_recommendations,
    mine_association_rules,
)
from shelfwright.plans.models.segments import customer_segments
from shelfwright.plans.models.shipping import shipping_charge_model
from tests.support.comparison import collect_as_map, collect_rows, run_duckdb_query
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.rows import address, item, order, payment, product

TRAINING_TIMESTAMP = datetime(2024, 5, 28)

# Maps each model to its key column and a query for the keys expected in its output.
COVERAGE = {
    order_anomaly_scores: ("order_id", "SELECT entity_id FROM sales_order"),
    order_cancel_risk: (
        "order_id",
        "SELECT entity_id FROM sales_order WHERE created_at >= '2024-06-01'",
    ),
    shipping_charge_model: (
        "order_id",
        "SELECT entity_id FROM sales_order WHERE created_at >= '2024-06-01'"
        " AND shipping_description || weight || base_shipping_amount IS NOT NULL",
    ),
    recipient_address_matching: (
        "address_id",
        "SELECT entity_id FROM sales_order_address WHERE address_type = 'shipping'",
    ),
}


@pytest.mark.parametrize("job", COVERAGE)
def test_models_return_one_finite_result_per_edge_case_row(spark, awkward_dir, job):
    key, sql = COVERAGE[job]
    result_df = job(spark, awkward_dir)
    rows = collect_rows(result_df)
    expected = sorted(row["entity_id"] for row in run_duckdb_query(sql, awkward_dir))
    assert sorted(row[key] for row in rows) == expected
    double_columns = [name for name, dtype in result_df.dtypes if dtype == "double"]
    assert all(0 <= row[name] < math.inf for row in rows for name in double_columns)


def test_forecast_ignores_future_sales_and_dampens_bulk_orders(spark, add_rows):
    weeks = [TRAINING_TIMESTAMP - timedelta(weeks=offset) for offset in range(10)]
    data_dir = add_rows(
        [
            item(1, sku, 2, created_at=week)
            for week in weeks
            for sku in ("steady", "bulk")
        ],
        item(1, "bulk", 5_000, created_at=weeks[1]),
        item(1, "steady", 70, created_at=datetime(2024, 6, 3)),
        [item(1, "later only"), item(1, None, created_at=TRAINING_TIMESTAMP)],
    )
    forecast_df = sku_demand_forecast(spark, data_dir)
    rows = collect_sorted_tuples(
        forecast_df, "sku", "week_start", "actual_units", "forecast_units"
    )
    assert all(2 < units < 30 for *_, units in rows[:4])
    actuals = {3: 70, 10: 0, 17: 0, 24: 0}
    assert rows[4:] == [
        ("steady", date(2024, 6, day), units, 2) for day, units in actuals.items()
    ]


def test_infinite_bulk_factor_disables_bulk_order_dampening(spark, add_rows):
    data_dir = add_rows(
        [item(1, "a", n, created_at=TRAINING_TIMESTAMP) for n in [1] * 9 + [1024]]
    )
    for bulk_factor, units in ((10, 29), (math.inf, 1033)):
        forecast_df = sku_demand_forecast(
            spark, data_dir, weeks=1, bulk_factor=bulk_factor
        )
        assert collect_sorted_tuples(forecast_df, "forecast_units") == [(units,)]


def test_disabling_significance_threshold_includes_uninformative_words(spark, add_rows):
    labeled = (
        [("red", "few")] * 3 + [("red", "many")] + [("one two three four", "many")] * 3
    )
    data_dir = add_rows(
        *[
            product(n, None, TRAINING_TIMESTAMP, name=t, category=c)
            for n, (t, c) in enumerate(labeled)
        ],
        product(10, "a", name="red"),
    )
    for significance, category in ((30, "many"), (-math.inf, "few")):
        predictions_df = product_category_model(
            spark, data_dir, significance=significance
        )
        assert collect_sorted_tuples(predictions_df) == [(10, None, category)]


def test_zero_threshold_includes_weak_association_rules(spark):
    baskets_df = create_df(
        spark, [(0, "pegs"), *((n, "tent") for n in range(30))], "basket item"
    )
    assert collect_sorted_tuples(mine_association_rules(baskets_df, 1, 0.05)) == [
        ("pegs", "tent", 1 / 11)
    ]
    assert collect_sorted_tuples(mine_association_rules(baskets_df, 1, 0)) == [
        ("pegs", "tent", 1 / 11),
        ("tent", "pegs", 1 / 40),
    ]


def test_forecast_requires_monday_start_date(spark, empty_dir):
    with pytest.raises(ValueError, match="Monday"):
        sku_demand_forecast(spark, empty_dir, first_week=date(2024, 6, 4))


def test_recommendations_rank_co_purchases_first_and_fill_remaining_slots(
    spark, add_rows
):
    baskets = (
        [["tent", "pegs"]] * 3
        + [["mug"]] * 4
        + [["tent"], ["tent", "pegs", "mug"], ["rare"]]
    )
    data_dir = add_rows(
        [
            order(n, customer_id=n, created_at=TRAINING_TIMESTAMP)
            for n in range(len(baskets))
        ],
        [
            item(order_id, sku)
            for order_id, basket in enumerate(baskets)
            for sku in basket
        ],
        [order(50, customer_id=50), item(50, "later only")],
        [order(order_id, created_at=TRAINING_TIMESTAMP) for order_id in (60, 61)],
        [
            item(order_id, sku)
            for order_id in (60, 61)
            for sku in ("pegs", "guests only")
        ],
    )
    recommendations = collect_sorted_tuples(
        product_recommendations(spark, data_dir, count=2)
    )
    assert [row for row in recommendations if row[0] in (7, 8, 50)] == [
        (7, 1, "pegs"),
        (7, 2, "mug"),
        (8, 1, "rare"),
    ]


def test_saved_model_scores_new_orders_without_target_leakage(
    spark, add_rows, output_dir
):
    history = [("canceled", "cheque")] * 5 + [("complete", "card")] * 15
    data_dir = add_rows(
        [
            order(n, state=state, created_at=TRAINING_TIMESTAMP)
            for n, (state, _) in enumerate(history)
        ],
        [
            payment(order_id, method=method)
            for order_id, (_, method) in enumerate(history)
        ],
    )
    order_cancel_risk(spark, data_dir, output_dir)
    add_rows(
        [order(30, state="canceled"), payment(30)],
        [order(31, state="complete"), payment(31, base_amount_paid=10)],
        [order(32), payment(32, method="cheque")],
        order(33, state=None, base_grand_total=None, shipping_description=None),
    )
    scored_df = score_new_orders(spark, data_dir, output_dir)
    risks = collect_as_map(scored_df, "order_id", "risk")
    assert risks[30] == risks[31] < risks[32] and 0 <= risks[33] <= 1
    assert collect_as_map(scored_df, "order_id", "canceled") == {
        30: True,
        31: False,
        32: None,
        33: None,
    }


def test_shipping_charge_model_is_robust_to_outliers(spark, add_rows):
    def make_shipped_order(order_id, weight, charge, **overrides):
        return order(order_id, weight=weight, base_shipping_amount=charge, **overrides)

    data_dir = add_rows(
        [
            make_shipped_order(
                n, n, 0 if n % 10 == 5 else 5 + 2 * n, created_at=TRAINING_TIMESTAMP
            )
            for n in range(30)
        ],
        make_shipped_order(
            30, 3, 9, created_at=TRAINING_TIMESTAMP, shipping_description="Once"
        ),
        [
            make_shipped_order(40, 10, 999),
            make_shipped_order(41, -50, 1),
            make_shipped_order(42, None, 1),
        ],
        make_shipped_order(43, 8, 1, shipping_description="Once"),
        make_shipped_order(44, 10, 1, shipping_description="Unseen"),
    )
    predictions = collect_as_map(
        shipping_charge_model(spark, data_dir), "order_id", "expected_charge"
    )
    assert predictions == {
        40: pytest.approx(25, abs=0.1),
        41: 0,
        43: 9,
        44: pytest.approx(25, abs=5),
    }


def test_category_model_uses_only_text_features(spark, add_rows):
    labeled = [
        ("Dome Tent", "camping"),
        ("Tent Pegs", "camping"),
        ("Road Bike", "cycling"),
    ]
    data_dir = add_rows(
        *[
            product(n, None, TRAINING_TIMESTAMP, name=t, category=c)
            for n, (t, c) in enumerate(labeled)
        ],
        product(10, "a", name="BIKE bell", category="wrong"),
        product(
            11, "b", TRAINING_TIMESTAMP, short_description="<tent>For the road</tent>"
        ),
        product(12, None),
    )
    assert collect_sorted_tuples(product_category_model(spark, data_dir)) == [
        (10, "wrong", "cycling"),
        (11, None, "cycling"),
        (12, None, "camping"),
    ]


def test_identical_customers_share_segment_with_too_few_distinct_profiles(
    spark, add_rows
):
    totals = [None, -5, 900, 900]
    data_dir = add_rows(
        [
            order(n, customer_id=n, base_grand_total=total)
            for n, total in enumerate(totals)
        ],
        [order(8), order(9, customer_id=9, state="canceled")],
    )
    assert collect_sorted_tuples(customer_segments(spark, data_dir)) == [
        (0, 1, 1, 0, 0),
        (1, 1, 1, -5, 0),
        (2, 1, 1, 900, 1),
        (3, 1, 1, 900, 1),
    ]


def test_anomalous_orders_rank_first_and_include_reasons(spark, add_rows):
    data_dir = add_rows(
        [order(order_id) for order_id in range(80)],
        [item(order_id, "tent", 700 if order_id == 7 else 1) for order_id in range(80)],
        [payment(order_id) for order_id in range(80)],
        order(99, base_grand_total=None, created_at=datetime(2024, 3, 10, 2, 30)),
    )
    ranked = collect_sorted_tuples(
        order_anomaly_scores(spark, data_dir), "anomaly_rank", "order_id", "reasons"
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 82))
    assert ranked[0][1] == 99 and {"hour: 2", "total: unknown", "lines: 0"} <= set(
        ranked[0][2]
    )
    assert ranked[1:3] == [(2, 7, ["largest_quantity: 512+"]), (3, 0, [])]


def test_anomaly_score_sums_relative_surprisal_across_features(spark):
    rng = Random(1)
    rows = [
        (n, rng.choice("aaaabbc"), rng.choice(["x", "x", "", None])) for n in range(200)
    ]
    histograms = [
        Counter(row[index] for row in rows if row[index] is not None)
        for index in (1, 2)
    ]
    expected = {
        order_id: sum(
            math.log2(max(hist.values()) / hist[v])
            for hist, v in zip(histograms, features)
            if v in hist
        )
        for order_id, *features in rows
    }
    ranked_df = rank_by_anomaly_score(create_df(spark, rows, "order_id one other"))
    assert collect_as_map(ranked_df, "order_id", "score") == pytest.approx(
        expected, abs=1e-3
    )


def test_address_matching_merges_variants_but_not_neighboring_addresses(
    spark, add_rows
):
    clusters = [
        [
            {"street": "12 Maple Ridge St", "postcode": None},
            {"street": "12 Maple Ridge St", "firstname": "Same"},
            {"street": "12 Maple Ridge St"},
            {"street": " 12  MAPLE RIDGE STREET"},
            {"street": "12 Mapel Ridge St."},
            {"street": "12 Maple Rige St Rear", "city": None},
            {
                "street": '12 Maple Ridge St\n"Blue gate", ring 2 times. '
                + "Thanks! " * 900
            },
            {"street": "2 Maple Ridge St", "firstname": "Same", "country_id": None},
        ],
        [
            {"street": "12 Maple Ridge St, Apt 4"},
            {"street": "12 Maple Ridge St #4"},
            {"street": "12 Maple Ridge St\nUit 4"},
            {"street": "Flat 4, 12 Maple Ridge St"},
            {"street": "c/o Test Ltd\n12 Maple Ridge St, Suite 4"},
        ],
        [{"street": "Flat 4, 90 Oak Rd"}],
        [
            {"street": f"5 {'Long ' * 50}{name} {'Way ' * 62}St"}
            for name in ("Maple", "Mapel")
        ],
        [{"street": "100 West Main St"}, {"street": "100 W Main Street"}],
        *([{"street": f"100 {direction} Main St"}] for direction in ("East", "Est")),
        *(
            [{"street": f"7 {direction} Oak Ave", "firstname": "Both"}]
            for direction in "EW"
        ),
        *([{"street": f"9 {direction} Pine St"}] for direction in ("NW", "NE", "N")),
        *([{"street": f"3 Avenue {letter}"}] for letter in ("A", "B", "")),
        *([{"street": f"4 {name} Rd"}] for name in ("Grove", "Rover")),
        *(
            [
                {"street": f"20 Elm St, Apt {unit}"} | recipient
                for recipient in ({}, {"firstname": "Both"})
            ]
            for unit in (1, 2)
        ),
        [{"street": "12 Maple Ridge St, Apt 5"}],
        [{"street": "13 Maple Ridge St"}],
        [{"street": "12b Maple Ridge St"}],
        [{"street": "12 Maple Ridge Ct"}],
        [{"street": "12 Maple Ridge St", "city": "Elsewhere", "postcode": "11111"}],
        [{"street": "12 Maple Ridge St", "country_id": "CA"}],
        [{"street": None, "firstname": "Same"}],
        [{"street": None, "firstname": "Same"}],
    ]
    variants = {
        100 * cluster_id + index: {"firstname": f"N{cluster_id}-{index}"} | variant
        for cluster_id, cluster in enumerate(clusters)
        for index, variant in enumerate(cluster)
    }
    data_dir = add_rows(
        [
            address(1, entity_id=address_id, **fields)
            for address_id, fields in variants.items()
        ],
        address(1, "billing"),
    )
    result_df = recipient_address_matching(spark, data_dir)
    matched = {row["address_id"]: row for row in collect_rows(result_df)}
    assert {n: row["place_id"] for n, row in matched.items()} == {
        n: n - n % 100 for n in variants
    }
    canonical = (
        matched[4]["street"],
        matched[4]["postcode"],
        matched[4]["place_addresses"],
    )
    assert canonical == ("12 Maple Ridge St", "98000", 8)
    assert [
        address_id for address_id in range(8) if matched[address_id]["is_standard"]
    ] == [1, 2]


@pytest.mark.parametrize("streets", [100, 1000])
def test_unrelated_streets_in_same_city_produce_no_signatures(
    spark, add_rows, monkeypatch, streets
):
    signature_counts = []

    def clustering_spy(signatures_df):
        signature_counts.append(signatures_df.count())
        return cluster_by_shared_values(signatures_df)

    monkeypatch.setattr(
        "shelfwright.plans.models.places.cluster_by_shared_values", clustering_spy
    )
    rng = Random(5)
    names = [
        "Maple",
        "Mapel",
        *("".join(rng.choices("abcdefgh", k=16)) for _ in range(streets)),
    ]
    rows = [
        address(1, entity_id=n, firstname=f"N{n}", street=f"1 {name} St")
        for n, name in enumerate(names)
    ]
    place_ids = collect_as_map(
        recipient_address_matching(spark, add_rows(rows)), "address_id", "place_id"
    )
    assert place_ids == {n: n for n in range(len(names))} | {1: 0}
    assert signature_counts[0] < 10
