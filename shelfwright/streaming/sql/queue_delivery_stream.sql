-- The messages, redeliveries and lags of each hour of the queue.
WITH messages AS (
    SELECT date_trunc('hour', enqueued_at) AS hour_start,
        epoch_us(delivered_at) - epoch_us(enqueued_at) AS lag_us,
        lag_us // 1000 - (lag_us % 1000 < 0)::INT AS lag_ms,
        count(*) OVER (PARTITION BY message_id) AS times
    FROM (SELECT DISTINCT message_id, enqueued_at, delivered_at FROM cache_queue_message)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivered_at) = 1
)
SELECT hour_start, count(*) AS messages, count(*) FILTER (times > 1) AS redelivered,
    sum(times)::BIGINT AS deliveries, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms
FROM messages
GROUP BY hour_start
