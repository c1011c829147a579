-- The different skus to pick for each order that stands.
SELECT DISTINCT order_id, sku FROM {{standing_items}} WHERE product_type = 'simple'
