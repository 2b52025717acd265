WITH scheduled AS (
    SELECT rev_item_id, count(*) AS open_lines,
        sum(trx_amount) FILTER (is_current) AS still_open,
        sum(trx_amount) FILTER (is_current IS NULL) AS stale
    FROM forecast_lines
    LEFT JOIN (
        SELECT DISTINCT rev_item_id, forecast_no, true AS is_current
        FROM {{item_forecasts}}
        WHERE status = 'A' AND row_deleted = 'N'
    ) USING (rev_item_id, forecast_no)
    WHERE status IN ('P', 'H') AND row_deleted = 'N'
    GROUP BY ALL
), posted AS (
    SELECT rev_item_id,
        coalesce(sum(-signed_transactional) FILTER (entry_type IN ('C', 'D')), 0) AS balance
    FROM {{live_entries}}
    WHERE acct_type = 'DR' AND rev_item_id IS NOT NULL
    GROUP BY ALL
), items AS (
    SELECT rev_item_id, coalesce(status = 'A' AND row_deleted = 'N', false) AS is_active
    FROM revenue_items
)
SELECT rev_item_id,
    CASE
        WHEN is_active IS NULL THEN 'unknown_item'
        WHEN NOT is_active THEN 'inactive_item'
        WHEN balance IS NULL THEN 'not_deferred'
        WHEN open_lines IS NULL THEN 'nothing_scheduled'
        ELSE 'amount_differs'
    END AS finding,
    coalesce(still_open, 0)::DECIMAL(28, 2) AS scheduled_amount,
    coalesce(stale, 0)::DECIMAL(28, 2) AS stale_amount,
    coalesce(balance, 0)::DECIMAL(28, 2) AS deferred_amount,
    (deferred_amount - scheduled_amount)::DECIMAL(28, 2) AS difference
FROM scheduled
FULL JOIN posted USING (rev_item_id)
LEFT JOIN items USING (rev_item_id)
WHERE difference <> 0 OR (NOT is_active AND deferred_amount <> 0)
