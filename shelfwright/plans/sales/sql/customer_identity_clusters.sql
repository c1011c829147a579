-- Each order with the orders that shared accounts, e-mails and phones connect it to.
WITH RECURSIVE held AS (
    SELECT entity_id AS order_id, 'account ' || customer_id AS identifier FROM sales_order
    UNION
    SELECT entity_id, 'e-mail ' || nullif(lower(trim(customer_email, ' ')), '') FROM sales_order
    UNION
    SELECT parent_id, 'phone ' || digits
    FROM (SELECT *, regexp_replace(telephone, '[^0-9]', '', 'g') AS digits FROM sales_order_address)
    WHERE address_type = 'billing' AND length(digits) >= 7 AND trim(digits, '0') <> ''
        AND parent_id IN (SELECT entity_id FROM sales_order)
), links AS (
    SELECT DISTINCT a.identifier, b.identifier AS other FROM held a JOIN held b USING (order_id)
), reached AS (
    SELECT identifier, min(order_id) AS from_order FROM held GROUP BY identifier
    UNION
    SELECT other, from_order FROM reached JOIN links USING (identifier)
), clustered AS (
    SELECT order_id, coalesce(min(from_order), order_id) AS cluster_id
    FROM held
    LEFT JOIN reached USING (identifier)
    GROUP BY order_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clustered
