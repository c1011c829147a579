"""Scheduled report comparing stock with reservations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwright.functions.numbers import whole, format_quantity
from shelfwright.functions.text import is_full_match
from shelfwright.operators.joins import lookup, many_to_many_join
from shelfwright.plans.catalog.attributes import resolve_attributes
from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.sources.shop import Catalog, Shop
from shelfwright.sources.stored import VersionedOutput

# Column headers expected by downstream consumers.
CSV_HEADER = ("SKU", "Quantity", "Reserved Quantity", "Stock Status", "Enabled Status")


def get_products_in_stock(catalog: Catalog, stock: DataFrame) -> DataFrame:
    """Return one row per (positive stock row, status row) pair for products with a numeric SKU."""
    (status,) = resolve_attributes(catalog, ["status"])
    statuses = catalog.values.filter(status.has_row).select(
        "entity_id", status.value.alias("enabled_status")
    )
    in_stock = stock.filter(col("qty") > 0).select(
        col("product_id").alias("entity_id"),
        whole("qty").alias("quantity"),
        "stock_status",
    )
    numeric_sku_products = catalog.entities.filter(is_full_match(col("sku"), "[0-9]+"))
    joined = lookup(
        numeric_sku_products.join(in_stock, "entity_id"), statuses, "entity_id", "inner"
    )
    return joined.select("sku", "quantity", "stock_status", "enabled_status")


def join_stock_to_reservations(
    catalog: Catalog, stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Join reservations to `get_products_in_stock` on SKU, with one row per matching pair.

    Consumers do their own aggregation, so duplicate rows and per-store status rows fan out in the
    output. The product side is built first so the ledger is joined only once.
    """
    reserved = reservations.select("sku", whole("quantity").alias("reserved_quantity"))
    return many_to_many_join(
        reserved, get_products_in_stock(catalog, stock), "sku"
    ).select("sku", "quantity", "reserved_quantity", "stock_status", "enabled_status")


def publish_csv(report: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish the report in UTF-8 CSV as the output's current version, and read it back."""
    formatted_quantities = {
        name: format_quantity(name) for name in ("quantity", "reserved_quantity")
    }
    csv_rows = report.withColumns(formatted_quantities).toDF(*CSV_HEADER)
    path = output.publish(
        lambda version_dir: csv_rows.write.csv(
            version_dir, header=True, encoding="UTF-8"
        )
    )
    return output.spark.read.csv(path, csv_rows.schema, header=True).toDF(
        *report.columns
    )


def reservation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock per reservation for products with numeric SKUs, with whole-number quantities."""
    shop = Shop(spark, data_dir)
    return join_stock_to_reservations(shop.catalog, shop.stock, shop.reservations)


def reservation_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the reservation report as CSV, replacing the previous version.

    `reservation_report_csv/_current.txt` in the output directory always lists the report's files.
    """
    output = VersionedOutput(
        spark, f"{output_dir or new_scratch_path(spark)}/reservation_report_csv"
    )
    return publish_csv(reservation_report(spark, data_dir), output)
