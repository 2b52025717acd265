WITH RECURSIVE links AS (
    SELECT rev_item_id, order_code, original_amount
    FROM {{item_orders}} JOIN revenue_items USING (rev_item_id)
    WHERE row_deleted = 'N'
), reach AS (
    SELECT order_code, order_code AS origin FROM links
    UNION
    SELECT b.order_code, r.origin
    FROM reach r
    JOIN links a ON a.order_code = r.order_code
    JOIN links b ON b.rev_item_id = a.rev_item_id AND b.order_code > r.origin
), members AS (
    SELECT order_code, min(origin) AS combined_code FROM reach GROUP BY order_code
), totals AS (
    SELECT combined_code, count(*) AS item_count,
        coalesce(sum(original_amount), 0)::DECIMAL(28, 2) AS combined_amount
    FROM (SELECT DISTINCT * EXCLUDE (order_code) FROM members JOIN links USING (order_code))
    GROUP BY combined_code
)
SELECT order_code, combined_code, count(*) OVER (PARTITION BY combined_code) AS order_count,
    item_count, combined_amount
FROM members JOIN totals USING (combined_code)
