-- The product lookups, without copies.
SELECT DISTINCT call_id, call_key AS sku, called_at FROM api_call WHERE route = 'products'
