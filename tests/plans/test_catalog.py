from decimal import Decimal

import pytest

from shelfwright.plans.catalog.products import (
    product_flat_table,
    product_view,
    get_products_per_store,
)
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import assert_matches_reference_sql
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import attribute, product, product_value


def test_product_view_uses_default_store_values_of_first_entity(spark, add_rows):
    data_dir = add_rows(
        product(1, "a", name="First", price=0.125),
        product(2, "a", name="Second"),
        product(3, "b"),
        product_value(3, "name", "Only in another store", store_id=1),
    )
    assert collect_sorted_tuples(
        product_view(spark, data_dir), "sku", "name", "price"
    ) == [
        ("a", "First", Decimal("0.13")),
        ("b", None, 0),
    ]


def test_flat_table_supports_custom_and_unknown_attributes(spark, add_rows, output_dir):
    data_dir = add_rows(
        attribute(500, "pole.count", "int"),
        product(1, "a"),
        product_value(1, "status", 3, attribute_id=500),
    )
    product_flat_table(spark, data_dir, output_dir, codes=["pole.count", "nonesuch"])
    stored_df = StoredTable(spark, f"{output_dir}/flat_products").read()
    assert stored_df.dtypes[2:] == [("pole.count", "int"), ("nonesuch", "string")]
    assert collect_sorted_tuples(stored_df) == [(1, "a", 3, None)]


@pytest.mark.parametrize("codes", [[], ["name", "name"], ["sku"]])
def test_flat_table_rejects_empty_duplicate_or_reserved_codes(spark, empty_dir, codes):
    with pytest.raises(ValueError, match="attribute codes"):
        product_flat_table(spark, empty_dir, codes=codes)


def test_store_view_matches_reference_sql_above_max_listed_stores(spark, awkward_dir):
    view_df = get_products_per_store(
        Shop(spark, awkward_dir).catalog, max_listed_stores=1
    )
    assert_matches_reference_sql(view_df, "product_store_view", awkward_dir)
