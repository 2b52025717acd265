WITH bundles AS (
    SELECT rev_item_id, bundle_id, coalesce(sum(alloc_amount), 0) AS allocated
    FROM {{item_allocations}}
    WHERE is_allocated
    GROUP BY rev_item_id, bundle_id
    QUALIFY bundle_id = max(bundle_id) OVER (PARTITION BY rev_item_id)
), posted AS (
    SELECT rev_item_id,
        sum(signed_transactional) FILTER (acct_type = 'AR') AS billed,
        sum(-signed_transactional) FILTER (acct_type = 'SALES') AS recognised
    FROM {{live_entries}}
    WHERE entry_type IN ('D', 'C')
    GROUP BY ALL
), pending AS (
    SELECT rev_item_id, sum(trx_amount) AS still_due, min(recognition_date) AS next_due
    FROM forecast_lines
    SEMI JOIN (SELECT * FROM {{item_forecasts}} WHERE status = 'A' AND row_deleted = 'N')
        USING (rev_item_id, forecast_no)
    WHERE status = 'P' AND row_deleted = 'N'
    GROUP BY ALL
)
SELECT order_code, rev_item_id, book, original_amount, bundle_id,
    allocated::DECIMAL(28, 2) AS allocated_amount,
    coalesce(billed, 0)::DECIMAL(28, 2) AS billed_amount,
    coalesce(recognised, 0)::DECIMAL(28, 2) AS recognised_amount,
    coalesce(still_due, 0)::DECIMAL(28, 2) AS pending_amount,
    next_due
FROM revenue_items
JOIN {{item_orders}} USING (rev_item_id)
LEFT JOIN bundles USING (rev_item_id)
LEFT JOIN posted USING (rev_item_id)
LEFT JOIN pending USING (rev_item_id)
WHERE row_deleted = 'N'
