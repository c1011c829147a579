"""Data quality checks that flag catalog issues for editors to fix."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    substring,
    trim,
    when,
)

from shelfwright.functions.logic import any_of
from shelfwright.functions.numbers import coalesce_zero
from shelfwright.functions.reuse import pushdown_barrier
from shelfwright.functions.text import is_full_match, extract_distinct_words
from shelfwright.operators.joins import lookup
from shelfwright.operators.similarity import jaccard_similarity_join
from shelfwright.plans.catalog.attributes import (
    DEFAULT_STORE_ID,
    PRODUCT_ENTITY_TYPE,
    with_default_store_values,
)
from shelfwright.plans.catalog.products import (
    deduplicate_entities_by_sku,
    get_product_names,
)
from shelfwright.sources.schemas import BACKEND_TYPES
from shelfwright.sources.shop import Catalog, Shop

UPC_DIGITS = 12


def compute_attribute_quality(catalog: Catalog) -> DataFrame:
    """Compute product coverage and invalid value row counts for each attribute."""
    backend_type = col("backend_type")
    has_value = {dtype: col(f"value_{dtype}").isNotNull() for dtype in BACKEND_TYPES}
    is_filled = any_of(
        is_set & (backend_type == dtype) for dtype, is_set in has_value.items()
    )
    is_misplaced = any_of(
        is_set & (backend_type != dtype) for dtype, is_set in has_value.items()
    )
    attribute_types = catalog.attributes.select("attribute_id", "backend_type")
    value_stats = (
        lookup(catalog.values, attribute_types, "attribute_id")
        .groupBy("attribute_id", "entity_id", "store_id")
        .agg(
            count("*").alias("rows"),
            bool_or(is_filled).alias("filled"),
            count_if(is_misplaced).alias("misplaced"),
        )
    )
    product_ids = catalog.entities.select("entity_id", lit(True).alias("is_product"))
    has_default_value = (
        col("is_product") & col("filled") & (col("store_id") == DEFAULT_STORE_ID)
    )
    attribute_stats = (
        lookup(value_stats, product_ids, "entity_id")
        .groupBy("attribute_id")
        .agg(
            F.sum("rows").alias("value_rows"),
            count_if(has_default_value).alias("products_filled"),
            F.sum("misplaced").alias("misplaced_rows"),
            F.sum(when(col("is_product").isNull(), col("rows"))).alias("orphan_rows"),
            count_if(col("rows") > 1).alias("repeated_slots"),
        )
    )
    product_count = catalog.entities.agg(count("*")).scalar()
    return (
        catalog.attributes.join(attribute_stats, "attribute_id", "full")
        .filter(
            (col("entity_type_code") == PRODUCT_ENTITY_TYPE)
            | col("value_rows").isNotNull()
        )
        .select(
            "attribute_id",
            "attribute_code",
            "entity_type_code",
            coalesce_zero("value_rows").alias("value_rows"),
            coalesce_zero("products_filled").alias("products_filled"),
            (product_count - coalesce_zero("products_filled")).alias(
                "products_missing"
            ),
            coalesce_zero("misplaced_rows").alias("misplaced_rows"),
            coalesce_zero("orphan_rows").alias("orphan_rows"),
            coalesce_zero("repeated_slots").alias("repeated_slots"),
        )
    )


def has_valid_check_digit(upc: Column) -> Column:
    """Validate the UPC-A check digit. Assumes the code is exactly twelve digits."""
    weighted_digits = [
        substring(upc, position, 1).cast("int") * (3 if position % 2 else 1)
        for position in range(1, UPC_DIGITS + 1)
    ]
    return sum(weighted_digits) % 10 == 0


def find_invalid_upcs(products: DataFrame) -> DataFrame:
    """Return (`sku`, `upc`) rows with a missing, invalid or duplicate UPC, and the reason."""
    upc = col("upc")
    trimmed = products.select("sku", trim(upc).alias("upc"))
    upc_counts = trimmed.filter(upc != "").groupBy("upc").agg(count("*").alias("uses"))
    failure_reason = (
        when(upc.isNull() | (upc == ""), "MISSING")
        .when(~is_full_match(upc, f"[0-9]{{{UPC_DIGITS}}}"), "BAD_FORMAT")
        .when(~has_valid_check_digit(upc), "BAD_CHECK_DIGIT")
        .when(col("uses").isNotNull(), "SHARED")
    )
    default_count = (col("fault") != "MISSING").cast("long")
    return (
        lookup(trimmed, upc_counts.filter(col("uses") > 1), "upc")
        .withColumn("fault", failure_reason)
        .filter(col("fault").isNotNull())
        .select(
            "sku",
            "upc",
            "fault",
            coalesce("uses", default_count).alias("skus_with_upc"),
        )
    )


def find_near_duplicates(products: DataFrame, min_similarity: float) -> DataFrame:
    """Return all `sku` pairs whose `name` tokens meet the Jaccard similarity threshold."""
    tokenized = products.select(
        col("sku").alias("id"),
        pushdown_barrier(extract_distinct_words("name")).alias("words"),
    )
    pairs = jaccard_similarity_join(
        tokenized.filter(size("words") > 0), Fraction(str(min_similarity))
    )
    return pairs.toDF("sku_a", "sku_b", "similarity")


def catalog_attribute_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and orphaned, misplaced or duplicate value counts per attribute."""
    return compute_attribute_quality(Shop(spark, data_dir).catalog)


def product_upc_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose UPC is missing, malformed, duplicated or fails its check digit."""
    catalog = Shop(spark, data_dir).catalog
    return find_invalid_upcs(
        with_default_store_values(
            deduplicate_entities_by_sku(catalog.entities), catalog, ["upc"]
        )
    )


def product_near_duplicates(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Report SKU pairs with near-identical names, which may be duplicate listings."""
    return find_near_duplicates(
        get_product_names(Shop(spark, data_dir).catalog), min_similarity
    )
