"""Features available at checkout time, shared by the order scoring models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, upper, when

from shelfwright.plans.orders.documents import pivot_address_labels
from shelfwright.plans.orders.terms import (
    BILLING,
    SHIPPING,
    get_first_payments,
    rename_order_key,
)


def with_checkout_features(
    orders: DataFrame, payments: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Key orders by `order_id` and add `payment_method`, `destination` country, `address_match`."""

    def address_field_differs(field: str) -> Column:
        billing_value, shipping_value = (
            upper(trim(col(address_type)[field]))
            for address_type in (BILLING, SHIPPING)
        )
        return (
            (billing_value != shipping_value)
            & (billing_value != "")
            & (shipping_value != "")
        )

    address_match = (
        when(col(BILLING).isNull(), "no billing address")
        .when(col(SHIPPING).isNull(), "no shipping address")
        .when(address_field_differs("country"), "other country")
        .when(address_field_differs("zip"), "other postcode")
        .otherwise("same place")
    )
    address_features = pivot_address_labels(addresses).select(
        "order_id",
        upper(col(SHIPPING)["country"]).alias("destination"),
        address_match.alias("address_match"),
    )
    return (
        rename_order_key(orders)
        .join(get_first_payments(payments), "order_id", "left")
        .join(address_features, "order_id", "left")
    )
