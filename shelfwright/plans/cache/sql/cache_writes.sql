-- The valid deliveries.
SELECT * EXCLUDE (reason), delivered_at + INTERVAL 36 HOUR AS expires_at
FROM {{decoded_deliveries}}
WHERE reason IS NULL
