-- Each order's first billing and first shipping address.
SELECT parent_id AS order_id, address_type,
    coalesce(firstname || ' ' || lastname, '') AS name,
    coalesce(street, '') AS street,
    coalesce(city, '') AS city,
    coalesce(region, '') AS state,
    coalesce(country_id, '') AS country,
    coalesce(postcode, '') AS zip
FROM sales_order_address
WHERE address_type IN ('billing', 'shipping') AND parent_id IN (SELECT entity_id FROM sales_order)
QUALIFY row_number() OVER (PARTITION BY parent_id, address_type ORDER BY entity_id) = 1
