"""Build flat product records from the catalog."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, pmod, sequence

from shelfwright.functions.logic import any_of
from shelfwright.functions.numbers import round_to_cents, coalesce_zero
from shelfwright.operators.joins import broadcast_if_small, lookup
from shelfwright.plans.catalog.attributes import (
    DEFAULT_STORE_ID,
    STANDARD_ATTRIBUTES,
    pivot,
    resolve_attributes,
    with_default_store_values,
)
from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.sources.shop import Catalog, Shop
from shelfwright.sources.stored import StoredTable

# Product fields included alongside the SKU in documents, cache entries and lookup responses.
PRODUCT_FIELDS = ("name", "price", "description", "upc")

MAX_LISTED_STORES = 1_000


def deduplicate_entities_by_sku(entities: DataFrame) -> DataFrame:
    """Return one row per non-null `sku`, keeping the smallest `entity_id`."""
    with_sku = entities.filter(col("sku").isNotNull())
    return with_sku.groupBy("sku").agg(F.min("entity_id").alias("entity_id"))


def get_catalog_skus(entities: DataFrame) -> DataFrame:
    """Return the distinct SKUs in the catalog."""
    return deduplicate_entities_by_sku(entities).select("sku")


def products(catalog: Catalog) -> DataFrame:
    """Return one product per SKU with default store values. Only null prices are filled, with 0."""
    return _join_product_attributes(
        deduplicate_entities_by_sku(catalog.entities), catalog
    )


def get_product_names(catalog: Catalog) -> DataFrame:
    """Return only the `sku` and `name` columns of `products`."""
    with_names = with_default_store_values(
        deduplicate_entities_by_sku(catalog.entities), catalog, ["name"]
    )
    return with_names.drop("entity_id")


def get_products_for_skus(catalog: Catalog, skus: DataFrame, at_most: int) -> DataFrame:
    """Return `products` for up to `at_most` SKUs, broadcast if small to avoid a catalog shuffle."""
    matched_entities = catalog.entities.join(
        broadcast_if_small(skus, at_most), "sku", "left_semi"
    )
    unique_entities = deduplicate_entities_by_sku(matched_entities)
    values = catalog.values.join(
        broadcast_if_small(unique_entities, at_most), "entity_id", "left_semi"
    )
    return _join_product_attributes(unique_entities, replace(catalog, values=values))


def _join_product_attributes(entities: DataFrame, catalog: Catalog) -> DataFrame:
    codes = ["name", "price", "short_description", "upc"]
    return with_default_store_values(entities, catalog, codes).select(
        "sku",
        "entity_id",
        "name",
        round_to_cents(coalesce_zero("price")).alias("price"),
        col("short_description").alias("description"),
        "upc",
    )


def flat_products(catalog: Catalog, codes: Sequence[str]) -> DataFrame:
    """Return every catalog entity with one typed column per attribute code."""
    entities = catalog.entities.select("entity_id", "sku")
    if not codes or len({*codes, *entities.columns}) != len(codes) + len(
        entities.columns
    ):
        raise ValueError(
            f"attribute codes must be distinct and differ from {entities.columns}"
        )
    return with_default_store_values(entities, catalog, codes, as_declared=True)


def get_products_per_store(
    catalog: Catalog, max_listed_stores: int = MAX_LISTED_STORES
) -> DataFrame:
    """Return one row per product and store, using defaults for attributes with no override."""
    codes = ["name", "price", "status"]
    attributes = resolve_attributes(catalog, codes)
    is_default = col("store_id") == DEFAULT_STORE_ID
    overrides = catalog.values.filter(~is_default)
    defaults = pivot(catalog.values.filter(is_default), attributes, ["entity_id"])
    store_values = pivot(overrides, attributes, ["entity_id", "store_id"])
    entities = catalog.entities.select("entity_id", "sku").join(
        defaults, "entity_id", "left"
    )
    return (
        _replicate_per_store(
            entities, overrides.select("store_id").distinct(), max_listed_stores
        )
        .join(
            store_values.withColumnsRenamed({c: f"own_{c}" for c in codes}),
            store_values.columns[:2],
            "left",
        )
        .select(
            "entity_id",
            "store_id",
            "sku",
            coalesce("own_name", "name").alias("name"),
            round_to_cents(coalesce_zero(coalesce("own_price", "price"))).alias(
                "price"
            ),
            coalesce("own_status", "status").alias("status"),
            any_of(isnotnull(f"own_{code}") for code in codes).alias("overridden"),
        )
    )


def _replicate_per_store(
    df: DataFrame, stores: DataFrame, max_listed_stores: int
) -> DataFrame:
    """Replicate rows per store: explode a literal array if stores are few, else join on hash buckets."""
    store_ids = [row.store_id for row in stores.take(max_listed_stores + 1)]
    if len(store_ids) <= max_listed_stores:
        return df.withColumn("store_id", explode(lit(store_ids).cast("array<int>")))
    bucketed_stores = stores.withColumn(
        "group", pmod(F.hash("store_id"), lit(max_listed_stores))
    )
    replicated = df.withColumn(
        "group", explode(sequence(lit(0), lit(max_listed_stores - 1)))
    )
    return lookup(replicated, bucketed_stores, "group", "inner").drop("group")


def product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat product record per SKU, as used in documents and lookups."""
    return products(Shop(spark, data_dir).catalog)


def product_flat_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: Sequence[str] = tuple(STANDARD_ATTRIBUTES),
) -> DataFrame:
    """Write the catalog as a wide table of the selected attributes, for reporting and export."""
    output_dir = output_dir or new_scratch_path(spark)
    flattened = flat_products(Shop(spark, data_dir).catalog, codes)
    return StoredTable(spark, f"{output_dir}/flat_products").replace(flattened)


def product_store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's effective name, price and status per store."""
    return get_products_per_store(Shop(spark, data_dir).catalog)
