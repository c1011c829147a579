-- All pairs of skus whose names share at least four fifths of their words.
WITH named AS (
    SELECT sku,
        list_distinct(
            list_transform(regexp_extract_all(name, '[\pL\p{Nd}]+'), lambda word: lower(word))
        ) AS words
    FROM {{product_view}}
), uses AS (
    SELECT sku, len(words) AS size, unnest(words) AS word FROM named
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a
JOIN uses b ON a.word = b.word AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
