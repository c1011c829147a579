"""Tests that the approximate jobs stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest

from shelfwright.definitions import load_sql
from shelfwright.plans.cache.traffic import cache_working_set_approx
from shelfwright.plans.sales.buyers import (
    estimate_distinct_buyers,
    distinct_buyers_approx,
)
from shelfwright.plans.sales.revenue import QUANTILES, order_total_quantiles_approx
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import collect_rows, run_duckdb_query
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import NOW, item, order

TOTALS_SQL = """
    SELECT date_trunc('month', created_at)::DATE AS month,
        coalesce(shipping_description, '') AS shipping, base_grand_total AS total
    FROM sales_order WHERE base_grand_total IS NOT NULL
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (distinct_buyers_approx, "distinct_buyers_exact"),
        (cache_working_set_approx, "cache_working_set_exact"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, data_dir, job, exact):
    def index_by_group_key(rows: list[dict]) -> dict:
        return {tuple(row.values())[:-1]: tuple(row.values())[-1] for row in rows}

    estimates = index_by_group_key(collect_rows(job(spark, data_dir)))
    exact_counts = index_by_group_key(run_duckdb_query(load_sql(exact), data_dir))
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_stored_sketches_support_arbitrary_month_ranges(spark, add_rows, output_dir):
    purchases = list(enumerate([(1, "a"), (2, "b"), (3, "B "), (3, "c"), (4, "d")]))
    data_dir = add_rows(
        [
            order(order_id, created_at=NOW.replace(month=month), customer_email=email)
            for order_id, (month, email) in purchases
        ],
        [item(order_id, "tent") for order_id, _ in purchases],
    )
    distinct_buyers_approx(spark, data_dir, output_dir)
    sketches_df = StoredTable(spark, f"{output_dir}/monthly_buyer_sketches").read()
    start_month, end_month = (NOW.date().replace(month=month) for month in (2, 3))
    assert collect_sorted_tuples(
        estimate_distinct_buyers(sketches_df, start_month, end_month)
    ) == [("tent", 3, 2)]


def test_quantiles_are_observed_totals_within_half_percent_rank_error(spark, data_dir):
    totals_by_group = defaultdict(list)
    for row in run_duckdb_query(TOTALS_SQL, data_dir):
        totals_by_group[row["month"], row["shipping"]].append(row["total"])
    results = collect_rows(order_total_quantiles_approx(spark, data_dir))
    assert len(results) == len(totals_by_group)
    for row in results:
        totals = totals_by_group[row["order_month"], row["shipping"]]
        assert row["order_count"] == len(totals)
        for column, quantile in QUANTILES.items():
            assert row[column] in totals
            assert sum(total < row[column] for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= row[column] for total in totals) >= (
                quantile - 0.005
            ) * len(totals)
