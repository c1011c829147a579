"""Pivot entity-attribute-value (EAV) rows into columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, min_by, when

from shelfwright.sources.schemas import BACKEND_TYPES
from shelfwright.sources.shop import Catalog

PRODUCT_ENTITY_TYPE = "catalog_product"
DEFAULT_STORE_ID = 0

# The product attributes that every shop is expected to have, with their backend types.
STANDARD_ATTRIBUTES = {
    "name": "varchar",
    "brand": "varchar",
    "color": "varchar",
    "upc": "varchar",
    "category": "varchar",
    "description": "text",
    "short_description": "text",
    "price": "decimal",
    "special_price": "decimal",
    "cost": "decimal",
    "weight": "decimal",
    "status": "int",
    "visibility": "int",
    "warranty_months": "int",
}


@dataclass(frozen=True)
class Attribute:
    """A product attribute's code, IDs (empty if the shop doesn't define it) and backend type."""

    code: str
    ids: tuple[int, ...]
    backend_type: str

    @property
    def has_row(self) -> Column:
        return col("attribute_id").isin(*self.ids)

    @property
    def value(self) -> Column:
        return col(f"value_{self.backend_type}")


def resolve_attributes(
    catalog: Catalog, codes: Sequence[str], as_declared: bool = False
) -> list[Attribute]:
    """Look up product attributes by code, collecting one row per code to the driver.

    Resolving IDs up front enables predicate pushdown on the value table. Types come from
    `STANDARD_ATTRIBUTES`; with `as_declared`, the shop's attribute table takes precedence.
    """
    definitions = (
        catalog.attributes.filter(col("entity_type_code") == PRODUCT_ENTITY_TYPE)
        .filter(col("attribute_code").isin(*codes))
        .coalesce(1)
        .groupBy("attribute_code")
        .agg(collect_list("attribute_id"), min_by("backend_type", "attribute_id"))
        .take(len(codes))
    )
    ids_by_code = {code: tuple(ids) for code, ids, _ in definitions}
    types: Mapping[str, str] = STANDARD_ATTRIBUTES
    if as_declared:
        types = {
            **types,
            **{code: dtype for code, _, dtype in definitions if dtype in BACKEND_TYPES},
        }
    return [
        Attribute(code, ids_by_code.get(code, ()), types.get(code, "varchar"))
        for code in codes
    ]


def pivot(
    values: DataFrame, attributes: Sequence[Attribute], keys: Sequence[str]
) -> DataFrame:
    """Pivot attributes into columns in a single pass, taking the max non-null value per group."""
    attribute_ids = [
        attribute_id for attribute in attributes for attribute_id in attribute.ids
    ]
    return (
        values.filter(col("attribute_id").isin(*attribute_ids))
        .groupBy(*keys)
        .agg(*[F.max(when(a.has_row, a.value)).alias(a.code) for a in attributes])
    )


def with_default_store_values(
    entities: DataFrame,
    catalog: Catalog,
    codes: Sequence[str],
    as_declared: bool = False,
) -> DataFrame:
    """Left join the default store's attribute values to `entities` on `entity_id`."""
    defaults = catalog.values.filter(col("store_id") == DEFAULT_STORE_ID)
    values = pivot(
        defaults, resolve_attributes(catalog, codes, as_declared), ["entity_id"]
    )
    return entities.join(values, "entity_id", "left")
