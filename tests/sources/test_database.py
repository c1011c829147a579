"""Tests for the database source, using Spark temp views in place of JDBC tables."""

import pytest

from shelfwright.plans.snapshot.ingest import find_schema_mismatches
from shelfwright.sources import schemas
from shelfwright.sources.database import ShopDatabase
from tests.support.frames import collect_sorted_tuples

VALUE_KEY_SQL = "7 AS entity_id, 0S AS store_id, 73S AS attribute_id"
VIEWS = {
    "catalog_product_entity_varchar": f"SELECT {VALUE_KEY_SQL}, 'Tent' AS value",
    "catalog_product_entity_text": f"SELECT {VALUE_KEY_SQL}, 'long' AS value WHERE false",
    "catalog_product_entity_decimal": f"SELECT {VALUE_KEY_SQL}, 1.5 AS value",
    "catalog_product_entity_int": f"SELECT {VALUE_KEY_SQL}, 2 AS value",
    "eav_entity_type": "SELECT 4S AS entity_type_id, 'catalog_product' AS entity_type_code",
    "eav_attribute": "VALUES (73S, 'name', 4S, 'varchar', 'unused')"
    " AS t (attribute_id, attribute_code, entity_type_id, backend_type, note)",
    "cataloginventory_stock_status": "VALUES (3, 'many'), (90, 'few') AS t (product_id, qty)",
}


@pytest.fixture
def requests():
    return []


@pytest.fixture
def database(spark, requests):
    session = spark.newSession()
    for name, sql in VIEWS.items():
        session.sql(sql).createTempView(name)

    class ViewDatabase(ShopDatabase):
        def load(self, **options):
            requests.append(options)
            return session.sql(options.get("query") or f"TABLE {options['dbtable']}")

    return ViewDatabase(session, "jdbc:none", connections_per_table=4)


def test_value_tables_are_unioned_with_declared_types(database):
    values_df = database.read_as_is(schemas.PRODUCT_VALUES)
    assert find_schema_mismatches(values_df, schemas.PRODUCT_VALUES) == []
    assert {tuple(row)[3:] for row in values_df.collect()} == {
        ("Tent", None, None, None),
        (None, None, 1.5, None),
        (None, None, None, 2),
    }


def test_attributes_are_joined_to_entity_type(database):
    attributes_df = database.read_as_is(schemas.ATTRIBUTES)
    assert collect_sorted_tuples(attributes_df) == [
        (73, "name", 4, "catalog_product", "varchar")
    ]


def test_read_partitions_by_key_range_and_preserves_schema_mismatches(
    database, requests
):
    mismatches = find_schema_mismatches(
        database.read_as_is(schemas.STOCK), schemas.STOCK
    )
    assert [
        "qty is string" in mismatches[0],
        "stock_status is absent" in mismatches[1],
    ] == [True, True]
    assert requests[-1] == {
        "dbtable": schemas.STOCK.name,
        "partitionColumn": "product_id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
