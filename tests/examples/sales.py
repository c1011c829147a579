from datetime import date, datetime

from shelfwright.plans.sales.baskets import (
    basket_pairs,
    frequent_sku_sets,
    product_copurchase_rank,
)
from shelfwright.plans.sales.buyers import (
    customer_cohort_retention,
    customer_identity_clusters,
)
from shelfwright.plans.sales.revenue import (
    product_abc_classes,
    revenue_rollup,
    weekly_best_sellers,
)
from shelfwright.streaming.sales import sku_demand_window_stream
from tests.examples import TICK, ago, example
from tests.support.rows import NOW, address, item, order, payment, product

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


def baskets(*basket_skus: str) -> list:
    """Build one order per string, with one line item per character, plus a canceled order."""
    orders = [order(order_id, state=None) for order_id in range(len(basket_skus))]
    items = [
        item(order_id, sku) for order_id, skus in enumerate(basket_skus) for sku in skus
    ]
    return [
        orders,
        items,
        order(-1, state="canceled"),
        [item(-1, sku) for sku in "abcd"],
    ]


@example(basket_pairs)
def three_shared_baskets_are_needed():
    return baskets("abb", "abc", "abc", "a", "d", ""), [("a", "b", 3, 1.25)]


@example(frequent_sku_sets)
def ten_baskets_are_needed():
    return baskets(*["abcd"] * 9, "abc", "ab"), [
        (["a", "b"], 2, 11),
        (["a", "c"], 2, 10),
        (["b", "c"], 2, 10),
        (["a", "b", "c"], 3, 10),
    ]


@example(product_copurchase_rank)
def the_middle_of_a_path_after_twenty_steps():
    # The middle node's PageRank starts at 1/3 and becomes 0.9 - 0.85 * score on each iteration,
    # so it oscillates as it converges to 18/37.
    middle_score = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    return baskets("ab", "ab", "bc", "bc", "cd"), [
        ("b", 2, middle_score),
        *[(sku, 1, (1 - middle_score) / 2) for sku in "ac"],
    ]


@example(customer_cohort_retention)
def months_are_calendar_months():
    return [
        order(1, customer_email="a@x.test", created_at=NOW - TICK),
        order(2, customer_email=" A@x.test", created_at=NOW, base_grand_total=None),
        [order(3, customer_email="b@x.test"), order(4, customer_email=" ")],
        order(
            5,
            customer_email="b@x.test",
            created_at=datetime(2024, 1, 1),
            state="canceled",
        ),
    ], [(JUNE, 0, 2, 20, 1), (JUNE, 1, 1, 0, 0.5)]


@example(customer_identity_clusters)
def links_chain_and_placeholder_phones_link_nothing():
    phones = {3: "555-0100", 4: "(555) 0100", 5: "000-000-0000", 6: "000-000-0000"}
    return [
        [order(1, customer_id=7), order(2, customer_id=7, customer_email="a@x.test")],
        [
            order(3, customer_email="A@x.test "),
            order(4),
            order(5, customer_id=5550100),
            order(6),
        ],
        [
            address(order_id, "billing", telephone=phone)
            for order_id, phone in phones.items()
        ],
        [address(order_id, "billing", telephone="555010") for order_id in (5, 6)],
        address(6, "shipping", telephone="555-0100"),
    ], [*[(order_id, 1, 4) for order_id in (1, 2, 3, 4)], (5, 5, 1), (6, 6, 1)]


@example(product_abc_classes)
def exactly_80_and_95_percent_begin_the_next_class():
    revenues = {"a": 80, "b": 15, "d": 2.5, "c": 2.5, "free": None}
    return [
        order(1),
        [item(1, sku, base_row_total=total) for sku, total in revenues.items()],
    ], [
        ("a", 80, 1, 80, "A"),
        ("b", 15, 2, 95, "B"),
        ("c", 2.5, 3, 97.5, "C"),
        ("d", 2.5, 4, 100, "C"),
    ]


@example(revenue_rollup)
def missing_values_are_empty_and_summed_ones_null():
    return [
        [
            order(1, base_shipping_amount=1),
            address(1),
            address(1, country_id="CA"),
            payment(1),
        ],
        [
            payment(1, method="cheque"),
            order(2, state=None, base_grand_total=None),
            address(2),
        ],
        [order(3, created_at=NOW), address(3, "billing"), order(4, state="canceled")],
    ], [
        (3, JUNE, "US", "card", 1, 10, 1),
        (3, JUNE, "US", "", 1, 0, 0),
        (3, JULY, "", "", 1, 10, 0),
        (2, JUNE, "US", None, 2, 10, 1),
        (2, JULY, "", None, 1, 10, 0),
        (1, JUNE, None, None, 2, 10, 1),
        (1, JULY, None, None, 1, 10, 0),
        (0, None, None, None, 3, 20, 1),
    ]


@example(weekly_best_sellers)
def last_weeks_rank_may_lie_beyond_ten():
    skus = "abcdefghijk"
    return [
        [order(1), *product(1, "k", name="Kite")],
        [item(1, sku, created_at=NOW - TICK) for sku in skus],
        [item(1, "k", 2.5, created_at=NOW), item(1, "new", 2, created_at=NOW)],
    ], [
        *[
            (date(2024, 6, 24), rank, sku, None, 1, None)
            for rank, sku in enumerate(skus[:10], 1)
        ],
        (JULY, 1, "k", "Kite", 2.5, 11),
        (JULY, 2, "new", None, 2, None),
    ]


@example(sku_demand_window_stream)
def a_window_includes_its_start_and_not_its_end():
    return [
        item(1, "a", 2, created_at=NOW),
        item(1, "a", None, created_at=NOW - TICK),
    ], [
        (ago(hours=6), "a", 1, 0),
        (ago(hours=3), "a", 2, 2),
        (NOW, "a", 1, 2),
    ]
