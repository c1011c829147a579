"""Fuzz test of the decoder against Python's JSON parser, using randomly corrupted synthetic payloads."""

import json
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

from shelfwright.plans.cache.messages import decode
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.rows import encoded

VALID_PAYLOADS = [
    '{"Name":"Zelt \\"f\\u00fcr\\" 2","Sku":"100","Price":12.345,"Description":null,"Upc":"0"}',
    '{ "Price": -1.005e1, "Other": [1, {"a": true, "a": "\\n"}], "Sku": "😀\\ud83d\\ude00" }',
    '{"Sku":"a","Sku":"b","Price":99999999999999999.5}',
    '{"Sku":"a","Price":0.12499999999999999999999999999999999999999,"Name":"x"}',
    '{"Sku":"a","Price":1.234567890123456789e17}',
    '{"Sku":"a","Name":{"one":1,"other":2}}',
]
JSON_FRAGMENTS = [
    *'{}[]",:\\ \n\t.-+e0159/\x00é',
    "null",
    "true",
    '"Sku"',
    '"Price"',
    "NaN",
]


def generate_corrupted_payload(rng: Random) -> str:
    payload = rng.choice(VALID_PAYLOADS)
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(payload) + 1)
        payload = (
            payload[:index]
            + rng.choice([*JSON_FRAGMENTS, ""])
            + payload[index + rng.randrange(3) :]
        )
    return payload


def validate_payload(payload: str) -> tuple[str | None, Decimal | None]:
    """Return (reject reason, None) for an invalid payload, or (None, price) for a valid one."""
    parse_decimal = Context(prec=100, traps=[]).create_decimal
    try:
        product = json.loads(
            payload,
            parse_float=parse_decimal,
            parse_int=parse_decimal,
            parse_constant=int,
        )
    except ValueError:
        return "BAD_JSON", None
    if not isinstance(product, dict):
        return "BAD_JSON", None
    if not isinstance(product.get("Sku"), str):
        return "MISSING_SKU", None
    price = product.get("Price", Decimal(0))
    text_values = [product.get(field) for field in ("Name", "Description", "Upc")]
    is_valid_price = isinstance(price, Decimal) and price.copy_abs() < Decimal(
        "999999999999999999.995"
    )
    if not is_valid_price or not all(
        isinstance(value, str | None) for value in text_values
    ):
        return "BAD_FIELD", None
    return None, price.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_decoder_matches_strict_json_parser(spark):
    rng = Random(1)
    payloads = {generate_corrupted_payload(rng) for _ in range(20_000)}
    decoded_df = decode(
        create_df(
            spark, [(payload, encoded(payload)) for payload in payloads], "text body"
        )
    )
    mismatches = [
        (payload, reason, price, validate_payload(payload))
        for payload, reason, price in collect_sorted_tuples(
            decoded_df, "text", "reason", "price"
        )
        if (reason, None if reason else price) != validate_payload(payload)
    ]
    assert mismatches == []
