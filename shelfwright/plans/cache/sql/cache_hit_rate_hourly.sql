-- Product requests per hour, by what answered them.
SELECT date_trunc('hour', called_at) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (source = 'cache') AS hits,
    count(*) FILTER (source = 'database') AS database_reads,
    count(*) FILTER (source = 'missing') AS not_found,
    hits / requests AS hit_rate
FROM {{product_lookup}}
JOIN {{product_requests}} USING (call_id)
GROUP BY hour_start
