"""Row builders for the input tables, with defaults so that tests set only the relevant fields.

All names, addresses and messages are synthetic.
"""

import base64
import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwright.plans.catalog.attributes import STANDARD_ATTRIBUTES
from shelfwright.sources import schemas
from shelfwright.sources.schemas import FEED_TABLES, SHOP_TABLES, TableSchema

NOW = datetime(2024, 7, 1)
TWO_HOURS_AGO = NOW - timedelta(hours=2)
ATTRIBUTE_IDS = {
    code: attr_id for attr_id, code in enumerate(STANDARD_ATTRIBUTES, start=70)
}

_ids = count(5_000_000_000)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(20,4)": pa.decimal128(20, 4),
    "decimal(20,6)": pa.decimal128(20, 6),
}


@dataclass(frozen=True)
class Row:
    table: TableSchema
    values: dict


def write_tables(folder: Path, *rows: Row | Iterable[Row]) -> str:
    """Append one Parquet file to each table with new rows. The first call creates all tables."""
    rows = [
        row for group in rows for row in ([group] if isinstance(group, Row) else group)
    ]
    if not (folder / f"{schemas.ATTRIBUTES.name}.parquet").exists():
        rows += [
            attribute(ATTRIBUTE_IDS[c], c, value_type)
            for c, value_type in STANDARD_ATTRIBUTES.items()
        ]
    for table in (*SHOP_TABLES, *FEED_TABLES):
        path = folder / f"{table.name}.parquet"
        table_rows = [row.values for row in rows if row.table is table]
        if table_rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            file_name = f"{len(list(path.iterdir())):04d}.parquet"
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(_to_arrow_table(table, table_rows), path / f"_{file_name}")
            (path / f"_{file_name}").rename(path / file_name)
    return str(folder)


def _to_arrow_table(schema: TableSchema, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= schema.columns.keys() for row in rows)
    columns = {}
    for name, data_type in schema.columns.items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def order(entity_id: int, **values) -> Row:
    created_at = values.get("created_at", TWO_HOURS_AGO)
    defaults = {
        "entity_id": entity_id,
        "increment_id": f"{entity_id:09d}",
        "state": "processing",
        "status": "processing",
        "shipping_description": "Ground",
        "base_grand_total": 10,
        "base_shipping_amount": 0,
        "created_at": created_at,
        "updated_at": created_at,
    }
    return Row(schemas.ORDERS, defaults | values)


def payment(order_id: int, **values) -> Row:
    defaults = {"entity_id": next(_ids), "parent_id": order_id, "method": "card"}
    return Row(schemas.PAYMENTS, defaults | values)


def address(
    order_id: int | None, address_type: str | None = "shipping", **values
) -> Row:
    defaults = {
        "entity_id": next(_ids),
        "parent_id": order_id,
        "address_type": address_type,
        "firstname": "Ana",
        "lastname": "Test",
        "street": "1 Elm St",
        "city": "Testville",
        "region": "WA",
        "country_id": "US",
        "postcode": "98000",
    }
    return Row(schemas.ADDRESSES, defaults | values)


def item(order_id: int, sku: str | None, quantity=1, **values) -> Row:
    defaults = {
        "item_id": next(_ids),
        "order_id": order_id,
        "sku": sku,
        "qty_ordered": quantity,
        "product_type": "simple",
        "created_at": TWO_HOURS_AGO,
    }
    return Row(schemas.ITEMS, defaults | values)


def attribute(
    attribute_id: int, code: str, value_type: str, of: str = "catalog_product"
) -> Row:
    values = (attribute_id, code, len(of), of, value_type)
    return Row(schemas.ATTRIBUTES, dict(zip(schemas.ATTRIBUTES.columns, values)))


def product(
    entity_id: int, sku: str | None, updated_at=TWO_HOURS_AGO, **attributes
) -> list[Row]:
    """Build a product entity row and its default-store value rows, passed by attribute code."""
    entity = {
        "entity_id": entity_id,
        "sku": sku,
        "type_id": "simple",
        "updated_at": updated_at,
    }
    value_rows = [
        product_value(entity_id, code, value) for code, value in attributes.items()
    ]
    return [Row(schemas.PRODUCT_ENTITIES, entity), *value_rows]


def product_value(entity_id: int, code: str, value, store_id: int = 0, **values) -> Row:
    defaults = {
        "entity_id": entity_id,
        "store_id": store_id,
        "attribute_id": ATTRIBUTE_IDS[code],
        f"value_{STANDARD_ATTRIBUTES[code]}": value,
    }
    return Row(schemas.PRODUCT_VALUES, defaults | values)


def stock(product_id: int, qty, stock_status: int | None = 1) -> Row:
    return Row(
        schemas.STOCK,
        {"product_id": product_id, "qty": qty, "stock_status": stock_status},
    )


def reservation(
    sku: str, quantity, number="000000001", event="order_placed", **values
) -> Row:
    defaults = {
        "reservation_id": next(_ids),
        "sku": sku,
        "quantity": quantity,
        "metadata": json.dumps({"event_type": event, "object_increment_id": number}),
        "created_at": TWO_HOURS_AGO,
    }
    return Row(schemas.RESERVATIONS, defaults | values)


def encoded(payload: str | bytes) -> str:
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def message(**fields) -> str:
    return encoded(json.dumps(fields))


def delivery(body: str | None, at: datetime = TWO_HOURS_AGO, **values) -> Row:
    defaults = {
        "message_id": next(_ids),
        "enqueued_at": at,
        "delivered_at": at,
        "body": body,
    }
    return Row(schemas.DELIVERIES, defaults | values)


def call(route: str, key: str | None, at: datetime = TWO_HOURS_AGO, **values) -> Row:
    defaults = {"call_id": next(_ids), "called_at": at, "route": route, "call_key": key}
    return Row(schemas.API_CALLS, defaults | values)


def export_file(
    name: str, content: str | None, at: datetime = TWO_HOURS_AGO, is_dir=False
) -> Row:
    values = {"name": name, "is_dir": is_dir, "modified_at": at, "content": content}
    return Row(schemas.EXPORT_FILES, values)


def header_record(
    ticket, number="000000001", date="06/03/2024", street="1 Elm St", method="GND"
):
    address_csv = f'"Ana Test","{street}","Testville",WA,US,98000'
    return f"PTH,I,{ticket},{number},C,{date},,,,75,,,{address_csv},,{address_csv},,,,,,,,{method}"


def detail_record(ticket, sku="100", units="1", line="1") -> str:
    return f"PTD,I,{ticket},{line},A,{sku},,,,,{units}"
