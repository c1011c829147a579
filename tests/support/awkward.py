"""Generate a small shop dataset with many instances of every edge case the schemas allow.

Values are drawn from short lists to produce duplicate keys, tied timestamps and exact boundary
values. All data is synthetic, including the personal details and the corrupted messages and files.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from shelfwright.plans.catalog.attributes import STANDARD_ATTRIBUTES
from tests.support import rows
from tests.support.rows import NOW, Row

CATALOG_SKUS = [
    "100",
    "101",
    "102",
    "007",
    "1000",
    "110",
    "a-1",
    "A-1",
    "１２",
    "😀1",
    "",
    "55\n",
]
UNKNOWN_SKUS = ["10", "100 ", "999", "😀", "～1", "010"]
QUANTITIES = [1, 1, 1, 2, 2.5, 0.4, 0, -0.5, -1.5, 1234.5, "99999999.9999"]
AMOUNTS = [
    0,
    10,
    10.01,
    10.0101,
    19.995,
    0.125,
    -2.675,
    250,
    "1234567890123456.7891",
    None,
]
TEXTS = [
    "Red Tent",
    "red  tent!",
    "Zelt für 2",
    'a "b", c\nd\\',
    "",
    " ",
    "～",
    "😀",
    None,
]
NAMES = [
    *TEXTS,
    "big red dome tent x2",
    "Big Red Dome Tent",
    "big red dome tent x2 pro",
]
BARCODES = [
    "036000291452",
    " 036000291452 ",
    "036000291453",
    "012345678905",
    "12345",
    "",
    None,
]
STREETS = [
    "1 Elm St",
    "1  ELM st ",
    "1 Elm St, Apt 2",
    '1 "Elm" St',
    "2 Oak Rd",
    '5" Pipe Way',
]
EMAILS = [
    "a@test.example",
    " A@Test.Example ",
    "b@test.example",
    "é@test.example",
    "",
    " ",
    None,
]
PHONES = [
    "555-010-0001",
    "(555) 0100001",
    "000-000-0000",
    "n/a",
    "12345",
    "５５５０１００００２",
    None,
]
ORDER_STATES = [
    "new",
    "processing",
    "processing",
    "holded",
    "complete",
    "closed",
    "canceled",
    None,
]
INVALID_MESSAGE_BODIES = [
    None,
    "",
    "not base64",
    "e30",
    rows.message(Sku="100") + "\n",
    rows.encoded(b'{"Sku": "\xff"}'),
    *map(rows.encoded, ["null", "[]", "7", " "]),
    *map(rows.encoded, ['{"Sku": "100"', '{"Sku": "100"} x', "{'Sku': '1'}"]),
    rows.encoded('[{"Sku": "100"}]'),
    rows.message(sku="100"),
    rows.message(Sku=100),
    rows.message(Sku=None),
    rows.message(Sku="100", Price="1.5"),
    rows.message(Sku="100", Price=None),
    rows.message(Sku="100", Price=1e30),
    rows.message(Sku="100", Upc=12),
    rows.message(Sku="100", Name={"a": 1}),
]
INVALID_TICKET_RECORDS = [
    "",
    "PTH,I",
    "PTH,I,T1,1",
    "PTD,I,T1,1,A,100",
    *[
        rows.header_record("T1", date=d)
        for d in ("6/3/2024", "02/30/2024", "01/01/0000", "")
    ],
    *[
        rows.detail_record("T1", units=n)
        for n in ("1.5", "", "2147483648", "１", "\t1", "+ 1")
    ],
]
INVALID_VALUE_OVERRIDES = [{"value_int": 1}, {"attribute_id": 1}, {"attribute_id": 3}]
ORDER_COUNT = 300
PRODUCT_COUNT = 18
FILE_COUNT = 70


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def rows(self) -> list[Row]:
        generators = (
            self.orders,
            self.catalog,
            self.deliveries,
            self.export_feed,
            self.lookups,
        )
        all_rows = [row for generate in generators for row in generate()]
        self.random.shuffle(all_rows)
        return all_rows

    def pick(self, *choices):
        return self.random.choice(choices)

    def below(self, limit: int) -> int:
        return self.random.randrange(limit)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.88 else self.pick(*alternatives)

    def some(self, *counts: int) -> range:
        return range(self.pick(*counts))

    def sku(self) -> str:
        return self.mostly(self.pick("100", "100", "100", *CATALOG_SKUS), *UNKNOWN_SKUS)

    def order_number(self) -> str:
        return f"{self.below(ORDER_COUNT):09d}"

    def nudge(self) -> timedelta:
        minutes = self.pick(0, 0, 10, 30, 60, 180)
        microseconds = self.pick(0, 0, 0, 1, -1)
        return timedelta(minutes=minutes, microseconds=microseconds)

    def recent_time(self) -> datetime:
        return (
            NOW
            - timedelta(hours=self.pick(0, 3, 13, 15, 24, 36, 48, 72, 108))
            + self.nudge()
        )

    def time(self) -> datetime:
        days_ago = timedelta(days=self.pick(7, 14, 28, 30, 35, 45))
        dst_transition = datetime(2024, 3, 10, 2)
        recent = self.recent_time()
        older = self.mostly(NOW - days_ago, dst_transition)
        return self.pick(recent, older + self.nudge())

    def orders(self) -> Iterator[Row]:
        for order_id in range(ORDER_COUNT):
            padded_id = f"{order_id:09d}"
            edge_case_numbers = [
                self.order_number(),
                "000000007",
                "7",
                f"{padded_id}-1",
                "9" * 18,
                None,
            ]
            number = self.mostly(padded_id, *edge_case_numbers)
            created_at = self.time()
            if self.mostly(True, False):
                yield self.order(order_id, number, created_at)
            yield from self.order_parts(order_id, created_at)
            yield from self.ledger(number, created_at)
        for order_id, parent_id in ((900, 901), (901, 900), (902, 900), (903, 903)):
            yield rows.order(order_id, relation_parent_id=parent_id)
        for order_id, seconds in enumerate((0, 0, 600, 1200.000001), start=910):
            created_at = rows.TWO_HOURS_AGO + timedelta(seconds=seconds)
            yield rows.order(
                order_id, created_at=created_at, customer_email=self.pick(*EMAILS[:2])
            )
            yield from (
                rows.item(order_id, "101", n)
                for n in self.pick([2], [1, 1], [0.5, 1.5])
            )

    def order(self, order_id: int, number: str | None, created_at: datetime) -> Row:
        return rows.order(
            order_id,
            increment_id=number,
            state=self.pick(*ORDER_STATES),
            shipping_description=self.mostly(self.pick("Ground", "Air"), "", None),
            base_grand_total=self.pick(*AMOUNTS),
            base_shipping_amount=self.mostly(0, *AMOUNTS),
            base_tax_amount=self.pick(0, 0.01, None),
            base_discount_amount=self.pick(0, -0.01, None),
            weight=self.pick(*QUANTITIES, None),
            created_at=created_at,
            updated_at=self.pick(created_at, self.time()),
            customer_id=self.pick(self.below(100), None),
            customer_email=self.pick(
                f"{self.below(150)}@test.example", self.pick(*EMAILS)
            ),
            relation_parent_id=self.pick(
                None, None, order_id - 1, self.below(order_id + 9)
            ),
        )

    def order_parts(self, order_id: int, created_at: datetime) -> Iterator[Row]:
        for _ in self.some(0, 1, 1, 1, 2):
            method = self.mostly(self.pick("card", "wallet"), "", None)
            yield rows.payment(
                order_id, method=method, base_amount_paid=self.pick(*AMOUNTS)
            )
        for _ in self.some(0, 2, 3):
            yield rows.address(
                self.mostly(order_id, None),
                self.mostly(self.pick("billing", "shipping"), "Billing", None),
                firstname=self.mostly("Ana", *TEXTS),
                street=self.pick(*STREETS, "1 Elm\nSt", None),
                city=self.mostly("Testville", *TEXTS),
                country_id=self.mostly("US", "us", "CA", "", None),
                telephone=self.mostly(f"555-010-{self.below(900):04d}", *PHONES),
            )
        for _ in self.some(0, 1, 1, 2, 3, 9):
            yield rows.item(
                order_id,
                self.mostly(self.sku(), self.sku(), None),
                self.mostly(self.pick(*QUANTITIES), 1, None),
                product_type=self.mostly("simple", "configurable", "Simple", None),
                created_at=self.mostly(created_at, self.time()),
                parent_item_id=self.mostly(None, 1),
                base_price=self.pick(*AMOUNTS),
                base_row_total=self.pick(*AMOUNTS),
            )

    def ledger(self, number: str | None, ordered_at: datetime) -> Iterator[Row]:
        sku = self.sku()
        for _ in self.some(0, 1, 2, 3):
            event = self.pick("order_placed", "order_placed", "shipment_created")
            metadata = json.dumps({"object_increment_id": number, "event_type": event})
            numeric_id_json = '{"object_increment_id": 7}'
            invalid_metadata = [
                None,
                "",
                metadata[:-1],
                f"[{metadata}]",
                metadata * 2,
                numeric_id_json,
            ]
            yield rows.reservation(
                sku,
                self.mostly(self.pick(-1, -1, 1), -0.4, -1234.5, 2.5, 0),
                metadata=self.mostly(metadata, *invalid_metadata),
                created_at=ordered_at + self.nudge(),
            )

    def catalog(self) -> Iterator[Row]:
        values_by_type = {
            "decimal": [10, 0.125, -0.005, 19.994999, None],
            "int": [1, 2, None],
        }
        values_by_code = {"name": NAMES, "upc": BARCODES}
        yield rows.attribute(1, "name", "varchar", of="customer")
        yield rows.attribute(2, "status", "int", of="customer")
        for entity_id, sku in enumerate([*CATALOG_SKUS, "100", "007", None, None]):
            yield from rows.product(entity_id, sku, updated_at=self.time())
        for entity_id in range(PRODUCT_COUNT):
            for code, value_type in list(STANDARD_ATTRIBUTES.items())[:-1]:
                for _ in self.some(0, 1, 2, 3):
                    value = self.pick(
                        *values_by_code.get(code, values_by_type.get(value_type, TEXTS))
                    )
                    overrides = self.mostly({}, *INVALID_VALUE_OVERRIDES)
                    store_id = self.pick(0, 0, 0, 1, -2)
                    yield rows.product_value(
                        entity_id, code, value, store_id, **overrides
                    )
            for _ in self.some(0, 1, 1, 2):
                yield rows.stock(
                    entity_id, self.pick(*QUANTITIES, 20, None), self.pick(0, 1, None)
                )

    def deliveries(self) -> Iterator[Row]:
        for message_id in range(160):
            fields = {
                "Name": self.pick(*TEXTS),
                "Price": self.pick(10, 10.0, 0.125, -2.675, 1e3),
                "Description": self.mostly(None, *TEXTS),
                "Upc": self.pick(*BARCODES),
                "Other": [{"Sku": 1}],
            }
            sampled_fields = dict(
                self.random.sample(list(fields.items()), self.pick(0, 0, 1, 5))
            )
            body = rows.message(Sku=self.sku(), **sampled_fields)
            body = (
                INVALID_MESSAGE_BODIES[message_id]
                if message_id < len(INVALID_MESSAGE_BODIES)
                else body
            )
            sent_at = self.recent_time()
            for delivered_at in sorted(
                {sent_at + self.nudge() for _ in self.some(1, 1, 3)}
            ):
                enqueued_at = self.mostly(sent_at, self.time())
                row = rows.delivery(
                    body, delivered_at, message_id=message_id, enqueued_at=enqueued_at
                )
                yield from [row] * self.pick(1, 1, 2)

    def export_feed(self) -> Iterator[Row]:
        edge_case_prefixes = [
            "_PT_WSI",
            ".PT_WSI é%20#",
            "PT_NO_UPDATE_PT_WSI",
            "pt_wsi",
            "PT-WSI",
        ]
        for index in range(FILE_COUNT):
            name = f"{self.pick(*['PT_WSI'] * 9, 'PT_NO_UPDATE', *edge_case_prefixes)}_{index}.csv"
            tickets = [
                self.mostly(f"T{self.below(60)}", "", " T1") for _ in self.some(1, 4)
            ]
            records = [
                record for ticket in tickets for record in self.ticket_records(ticket)
            ]
            self.random.shuffle(records)
            if index < len(INVALID_TICKET_RECORDS):
                records = [
                    records[0],
                    INVALID_TICKET_RECORDS[index],
                    *records,
                    self.pick(*INVALID_TICKET_RECORDS),
                ]
            padding = self.pick("", "\n", "\N{NO-BREAK SPACE}\N{EM SPACE}\r\n")
            text = padding + self.pick("\n", "\r\n", "\r\r\n").join(records) + padding
            content = self.mostly(text, padding, None)
            yield rows.export_file(name, content, self.time(), is_dir=index % 23 == 22)
            for ticket in tickets:
                yield from self.answers(name, ticket)

    def ticket_records(self, ticket: str) -> Iterator[str]:
        yield self.mostly(
            rows.detail_record(ticket), f"PTX,,{ticket}", f"pth,,{ticket}"
        )
        for _ in self.some(0, 1, 1, 1, 2):
            number = self.mostly(self.order_number(), "000000007", "", "none")
            date = self.pick("06/03/2024", "02/29/2024", "01/01/0001")
            street = self.pick(*STREETS)
            method = self.pick("GND", "")
            yield rows.header_record(ticket, number, date, street, method)
        for _ in self.some(0, 1, 3):
            units = self.pick("1", "2", " +3 ", "-1", "007", "2147483647")
            yield rows.detail_record(
                ticket, self.sku().strip("\n"), units, self.pick("1", "2")
            )

    def answers(self, file_name: str, ticket: str) -> Iterator[Row]:
        for _ in self.some(0, 1, 1, 3):
            response = rows.call(
                "picktickets",
                self.mostly(ticket, ticket, None),
                self.recent_time(),
                file_name=self.mostly(file_name, "other", None),
                status_code=self.pick(200, 299, 199, 300, 500, None),
                reason=self.pick("Conflict", "", None),
            )
            yield from [response] * self.pick(1, 1, 2)

    def lookups(self) -> Iterator[Row]:
        for _ in range(500):
            route = self.pick("products", "products", "orders")
            default_key = self.sku() if route == "products" else self.order_number()
            key = self.mostly(default_key, "x" * 300, None)
            caller = self.pick("app", "app", "App", "", None)
            lookup = rows.call(route, key, self.recent_time(), caller=caller)
            yield from [lookup] * self.pick(1, 1, 2)
