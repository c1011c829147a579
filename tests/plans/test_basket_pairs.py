"""Edge cases for basket pairs beyond the reference SQL comparison. All SKUs are synthetic."""

from pyspark.sql import functions as F

from shelfwright.plans.sales.baskets import basket_pairs
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.rows import item, order


def test_skus_with_colliding_hashes_remain_distinct(spark, add_rows):
    sku_a, sku_b = "sku-116636", "sku-176493"
    assert (
        create_df(spark, [(sku_a,), (sku_b,)], "sku")
        .select(F.hash("sku"))
        .distinct()
        .count()
        == 1
    )
    baskets = [[sku_a, sku_b]] * 3 + [[sku_a, "tent"]] * 3 + [[sku_b, "tent"]] * 2
    data_dir = add_rows(
        [order(order_id) for order_id in range(len(baskets))],
        [item(order_id, sku) for order_id, skus in enumerate(baskets) for sku in skus],
    )
    assert collect_sorted_tuples(basket_pairs(spark, data_dir)) == [
        (sku_a, sku_b, 3, 0.8),
        (sku_a, "tent", 3, 0.8),
    ]


def test_nulls_and_duplicates_do_not_inflate_basket_or_pair_counts(spark, add_rows):
    data_dir = add_rows(
        [order(order_id) for order_id in (1, 1, 2, 3, 4, 5)],
        [
            item(order_id, sku)
            for order_id in (1, 2, 3, 9, None)
            for sku in ("é", "", None)
        ]
        * 2,
        [item(4, None), item(5, "tent")],
    )
    assert collect_sorted_tuples(basket_pairs(spark, data_dir)) == [("", "é", 3, 4 / 3)]
