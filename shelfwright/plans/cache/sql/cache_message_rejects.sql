-- The invalid deliveries.
SELECT message_id, delivered_at, reason FROM {{decoded_deliveries}} WHERE reason IS NOT NULL
