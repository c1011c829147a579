from decimal import Decimal

import pytest

from shelfwright.plans.sales import margins
from shelfwright.plans.sales.margins import sales_margin_facts
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import collect_as_map, collect_rows
from tests.support.rows import item, order, product

METRIC_COLUMNS = ("revenue", "discount", "shipping", "tax", "cost", "margin")


def figures(text: str) -> list[Decimal | None]:
    return [None if value == "null" else Decimal(value) for value in text.split()]


def test_computes_allocations_cost_and_margin_per_order_line(spark, add_rows):
    data_dir = add_rows(
        product(1, "a", cost="1.0025", category="Tools"),
        product(2, "a", cost=99, category="Relisted"),
        product(3, "no cost"),
        order(
            1,
            base_discount_amount=-1,
            base_shipping_amount="0.05",
            base_tax_amount=None,
        ),
        item(1, "a", 2, item_id=11, base_row_total=10),
        item(1, "kit", item_id=12, base_row_total=20),
        item(1, "a", 1, item_id=13, parent_item_id=12),
        item(1, "a", 5, item_id=14, parent_item_id=12),
        item(1, "a", 1, item_id=15, base_row_total=-4),
        order(2, state=None, base_tax_amount="0.10"),
        item(2, "a", None, item_id=21, base_row_total=0),
        item(2, None, item_id=22),
        item(2, "a", item_id=23, base_row_total=-1),
        item(2, "no cost", item_id=24, parent_item_id=23),
        item(2, "a", item_id=25, parent_item_id=23),
        order(3, state="canceled"),
        item(3, "a", base_row_total=5),
        item(4, "a", base_row_total=5),
    )
    facts_df = sales_margin_facts(spark, data_dir)
    assert {
        row["item_id"]: [row[column] for column in METRIC_COLUMNS]
        for row in collect_rows(facts_df)
    } == {
        11: figures("10 -0.33 0.02 0 2.01 7.66"),
        12: figures("20 -0.67 0.03 0 6.02 13.31"),
        15: figures("-4 0 0 0 1.00 -5"),
        21: figures("0 0 0 0.03 null null"),
        22: figures("0 0 0 0.04 null null"),
        23: figures("-1 0 0 0.03 null null"),
    }
    categories = collect_as_map(
        facts_df.dropna(subset="category"), "item_id", "category"
    )
    assert categories == dict.fromkeys([11, 15, 21, 23], "Tools")


def test_rerun_overwrites_facts_unless_allocations_fail_reconciliation(
    spark, add_rows, output_dir, monkeypatch
):
    data_dir = add_rows(order(1, base_shipping_amount=3), item(1, "a", item_id=1))
    sales_margin_facts(spark, data_dir, output_dir)
    sales_margin_facts(spark, add_rows(item(1, "b", item_id=2)), output_dir)
    monkeypatch.setattr(margins, "share_out", lambda lines_df, *_: lines_df)
    with pytest.raises(ValueError, match="don't add up"):
        sales_margin_facts(spark, data_dir, output_dir)
    stored_df = StoredTable(spark, f"{output_dir}/margin_facts").read()
    assert collect_as_map(stored_df, "item_id", "shipping") == {
        1: Decimal("1.5"),
        2: Decimal("1.5"),
    }
