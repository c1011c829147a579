from shelfwright.plans.catalog.products import product_store_view
from shelfwright.plans.catalog.quality import (
    catalog_attribute_quality,
    product_near_duplicates,
    product_upc_audit,
)
from tests.examples import example
from tests.support.rows import ATTRIBUTE_IDS, product, product_value


@example(product_store_view)
def empty_text_overrides_and_null_does_not():
    return [
        [*product(1, "a", name="Tent", price=1.005, status=1), *product(2, None)],
        [
            product_value(1, "name", "", store_id=1),
            product_value(1, "name", None, store_id=2),
        ],
    ], [
        (1, 1, "a", "", 1.01, 1, True),
        (1, 2, "a", "Tent", 1.01, 1, False),
        (2, 1, None, None, 0, None, False),
        (2, 2, None, None, 0, None, False),
    ]


@example(catalog_attribute_quality)
def values_are_filled_misplaced_orphaned_or_repeated():
    unused_attrs = [
        (attr_id, code) for code, attr_id in ATTRIBUTE_IDS.items() if code != "name"
    ]
    return [
        [
            *product(1, "a", name=""),
            *product(2, "b"),
            product_value(1, "name", "again"),
        ],
        [
            product_value(2, "name", None, value_int=5),
            product_value(2, "name", "x", store_id=1),
        ],
        [
            product_value(9, "name", "orphan"),
            product_value(1, "name", "x", attribute_id=999),
        ],
    ], [
        (ATTRIBUTE_IDS["name"], "name", "catalog_product", 5, 1, 1, 1, 1, 1),
        (999, None, None, 1, 0, 2, 0, 0, 0),
        *[
            (*attribute, "catalog_product", 0, 0, 2, 0, 0, 0)
            for attribute in unused_attrs
        ],
    ]


@example(product_near_duplicates)
def four_words_of_five_are_enough_and_three_of_four_are_not():
    names = [
        "Red dome tent 2",
        "2, TENT-dome red red",
        "red dome tent 2 xl",
        "red dome tent",
        "!",
    ]
    return [product(i, "abcde"[i], name=name) for i, name in enumerate(names)], [
        ("a", "b", 1),
        ("a", "c", 0.8),
        ("b", "c", 0.8),
    ]


@example(product_upc_audit)
def the_first_fault_is_named():
    upcs = [
        None,
        " ",
        "36000291452",
        "036000291453",
        "036000291452",
        " 036000291452",
        "0" * 12,
    ]
    return [product(i, "abcdefg"[i], upc=upc) for i, upc in enumerate(upcs)], [
        ("a", None, "MISSING", 0),
        ("b", "", "MISSING", 0),
        ("c", "36000291452", "BAD_FORMAT", 1),
        ("d", "036000291453", "BAD_CHECK_DIGIT", 1),
        ("e", "036000291452", "SHARED", 2),
        ("f", "036000291452", "SHARED", 2),
    ]
