from datetime import date

from shelfwright.plans.cache.entries import cache_live
from shelfwright.plans.cache.lookup import (
    cache_hit_rate_hourly,
    cache_lifetime_tradeoff,
)
from shelfwright.plans.cache.recent import recent_products, recent_products_backfill
from shelfwright.plans.cache.traffic import (
    hot_lookup_skus_approx,
    unknown_sku_suggestions,
)
from shelfwright.streaming.cache import cache_expiry_stream
from tests.examples import TICK, ago, example
from tests.support.rows import NOW, call, delivery, item, message, product


@example(cache_live)
def an_entry_exactly_36_hours_old_is_gone():
    return [
        delivery(message(Sku="gone"), ago(hours=36)),
        delivery(message(Sku="last", Price=-1.005), ago(hours=36) + TICK),
        delivery(message(Sku="tied", Name="Loses", Upc="1"), NOW, message_id=1),
        delivery(message(Sku="tied", Name="Wins"), NOW, message_id=2),
        delivery(message(Sku="tied", Name="Not yet"), NOW + TICK),
    ], [
        ("last", None, -1.01, None, None, NOW + TICK),
        ("tied", "Wins", 0, None, None, ago(hours=-36)),
    ]


@example(cache_hit_rate_hourly)
def a_write_answers_from_its_own_moment_until_it_expires():
    return [
        product(1, "a"),
        delivery(message(Sku="a"), ago(hours=36)),
        [call("products", "a", ts) for ts in (ago(hours=36), NOW - TICK, NOW)] * 2,
        [call("products", None, ago(hours=1)), call("orders", "a", NOW)],
    ], [
        (ago(hours=36), 1, 1, 0, 0, 1),
        (ago(hours=1), 2, 1, 0, 1, 0.5),
        (NOW, 1, 0, 1, 0, 0),
    ]


@example(cache_lifetime_tradeoff)
def a_longer_lifetime_adds_an_outdated_hit():
    return [
        [*product(1, "fresh", price=1), *product(2, "stale", price=2)],
        delivery(message(Sku="fresh", Price=1), ago(hours=1)),
        delivery(message(Sku="stale", Price=1), ago(hours=48)),
        [call("products", sku, NOW) for sku in ("fresh", "stale")],
    ], [
        (1, 2, 0, 0, 0),
        *[(ttl_hours, 2, 1, 0, 0.5) for ttl_hours in (3, 6, 12, 24, 36, 48)],
        *[(ttl_hours, 2, 2, 1, 1) for ttl_hours in (72, 168)],
    ]


@example(recent_products)
def null_skus_use_up_places_and_ties_go_to_the_smaller_order():
    return [
        [item(9, None, created_at=NOW) for _ in range(98)],
        [item(9, "a", created_at=NOW), item(2, "cut"), item(1, "a")],
        item(9, "later", created_at=NOW + TICK),
        item(9, "parent", created_at=NOW, product_type="bundle"),
    ], [("a", 2, NOW)]


@example(recent_products_backfill)
def an_item_on_the_half_hour_belongs_to_that_run():
    return [
        item(1, "a", created_at=ago(hours=1)),
        item(2, "b", created_at=ago(minutes=30) + TICK),
    ], [(ago(hours=1), "a", 1), (ago(minutes=30), "a", 1), (NOW, "a", 1), (NOW, "b", 1)]


@example(hot_lookup_skus_approx)
def half_a_percent_is_reported():
    keys = ["hot"] * 992 + ["edge"] * 5 + ["cold"] * 3 + [None]
    day = date(2024, 6, 30)
    return [[call("products", key) for key in keys] * 2], [
        (day, "hot", 992, 1000),
        (day, "edge", 5, 1000),
    ]


@example(unknown_sku_suggestions)
def a_swap_is_two_edits():
    return [
        [*product(1, "123"), *product(2, "124"), *product(3, "124"), *product(4, "😀")],
        [call("products", key) for key in ("12", "12", "213", "123", "123 ", "", None)],
    ], [
        ("12", 2, 2, "123"),
        ("213", 1, 0, None),
        ("123 ", 1, 1, "123"),
        ("", 1, 1, "😀"),
    ]


@example(cache_expiry_stream)
def a_write_after_exactly_36_hours_starts_a_period():
    write_times = ago(hours=72) + TICK, ago(hours=36), NOW
    return [[delivery(message(Sku="a"), ts) for ts in write_times] * 2], [
        ("a", write_times[0], NOW, 2),
        ("a", NOW, ago(hours=-36), 1),
    ]
