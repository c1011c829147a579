"""Schema definitions for all input tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, non-nullable columns and optional unique key."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...]
    key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


ORDERS = TableSchema(
    "sales_order",
    {
        "entity_id": "bigint",
        "increment_id": "string",
        "state": "string",
        "status": "string",
        "shipping_description": "string",
        "base_grand_total": "decimal(20,4)",
        "base_shipping_amount": "decimal(20,4)",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "base_tax_amount": "decimal(20,4)",
        "base_discount_amount": "decimal(20,4)",
        "weight": "decimal(12,4)",
        "customer_id": "bigint",
        "customer_email": "string",
        "relation_parent_id": "bigint",
    },
    required=("entity_id", "created_at", "updated_at"),
    key="entity_id",
)
PAYMENTS = TableSchema(
    "sales_order_payment",
    {
        "entity_id": "bigint",
        "parent_id": "bigint",
        "method": "string",
        "base_amount_paid": "decimal(20,4)",
    },
    required=("entity_id", "parent_id"),
    key="entity_id",
)
ADDRESSES = TableSchema(
    "sales_order_address",
    {
        "entity_id": "bigint",
        "parent_id": "bigint",
        "address_type": "string",
        "firstname": "string",
        "lastname": "string",
        "street": "string",
        "city": "string",
        "region": "string",
        "country_id": "string",
        "postcode": "string",
        "telephone": "string",
    },
    required=("entity_id",),
    key="entity_id",
)
ITEMS = TableSchema(
    "sales_order_item",
    {
        "item_id": "bigint",
        "order_id": "bigint",
        "sku": "string",
        "qty_ordered": "decimal(12,4)",
        "product_type": "string",
        "created_at": "timestamp_ntz",
        "parent_item_id": "bigint",
        "base_price": "decimal(20,4)",
        "base_row_total": "decimal(20,4)",
    },
    required=("item_id", "order_id", "created_at"),
    key="item_id",
)
PRODUCT_ENTITIES = TableSchema(
    "catalog_product_entity",
    {
        "entity_id": "bigint",
        "sku": "string",
        "type_id": "string",
        "updated_at": "timestamp_ntz",
    },
    required=("entity_id", "type_id", "updated_at"),
    key="entity_id",
)
# Supported attribute backend types. Each has its own value column in `PRODUCT_VALUES`.
BACKEND_TYPES = ("varchar", "text", "decimal", "int")
PRODUCT_VALUES = TableSchema(
    "catalog_product_value",
    {
        "entity_id": "bigint",
        "store_id": "int",
        "attribute_id": "bigint",
        "value_varchar": "string",
        "value_text": "string",
        "value_decimal": "decimal(20,6)",
        "value_int": "int",
    },
    required=("entity_id", "store_id", "attribute_id"),
)
ATTRIBUTES = TableSchema(
    "eav_attribute",
    {
        "attribute_id": "bigint",
        "attribute_code": "string",
        "entity_type_id": "bigint",
        "entity_type_code": "string",
        "backend_type": "string",
    },
    required=(
        "attribute_id",
        "attribute_code",
        "entity_type_id",
        "entity_type_code",
        "backend_type",
    ),
    key="attribute_id",
)
STOCK = TableSchema(
    "cataloginventory_stock_status",
    {"product_id": "bigint", "qty": "decimal(12,4)", "stock_status": "int"},
    required=("product_id",),
)
RESERVATIONS = TableSchema(
    "inventory_reservation",
    {
        "reservation_id": "bigint",
        "sku": "string",
        "quantity": "decimal(12,4)",
        "metadata": "string",
        "created_at": "timestamp_ntz",
    },
    required=("reservation_id", "sku", "quantity", "created_at"),
    key="reservation_id",
)
DELIVERIES = TableSchema(
    "cache_queue_message",
    {
        "message_id": "bigint",
        "enqueued_at": "timestamp_ntz",
        "delivered_at": "timestamp_ntz",
        "body": "string",
    },
    required=("message_id", "enqueued_at", "delivered_at"),
)
EXPORT_FILES = TableSchema(
    "export_file",
    {
        "name": "string",
        "is_dir": "boolean",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
    required=("name", "is_dir", "modified_at"),
    key="name",
)
API_CALLS = TableSchema(
    "api_call",
    {
        "call_id": "bigint",
        "called_at": "timestamp_ntz",
        "route": "string",
        "call_key": "string",
        "caller": "string",
        "file_name": "string",
        "status_code": "int",
        "reason": "string",
    },
    required=("call_id", "called_at", "route"),
)

# Tables from the shop database, followed by the log feeds from its services.
SHOP_TABLES = (
    ORDERS,
    PAYMENTS,
    ADDRESSES,
    ITEMS,
    PRODUCT_ENTITIES,
    PRODUCT_VALUES,
    ATTRIBUTES,
    STOCK,
    RESERVATIONS,
)
FEED_TABLES = (DELIVERIES, EXPORT_FILES, API_CALLS)
