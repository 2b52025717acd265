SELECT order_code, bundle_id, alloc_option, alloc_date AS begin_date,
    coalesce(lead(alloc_date) OVER bundles - 1, DATE '2024-12-04') AS end_date
FROM (
    SELECT DISTINCT order_code, bundle_id, alloc_date, alloc_option
    FROM {{item_orders}}
    JOIN {{item_allocations}} USING (rev_item_id)
    WHERE is_allocated
)
WINDOW bundles AS (
    PARTITION BY order_code ORDER BY bundle_id, alloc_date NULLS FIRST, alloc_option NULLS FIRST
)
QUALIFY begin_date IS NULL OR begin_date < end_date
