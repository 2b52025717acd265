WITH active AS (
    SELECT * FROM {{item_forecasts}} WHERE status = 'A' AND row_deleted = 'N'
), lines AS (
    SELECT * FROM forecast_lines l SEMI JOIN active USING (rev_item_id, forecast_no)
    WHERE l.row_deleted = 'N'
), items AS (
    SELECT rev_item_id, book, original_amount, coalesce(n, 0) AS forecast_count,
        count(forecast_line_id) AS line_count,
        coalesce(sum(trx_amount), 0)::DECIMAL(28, 2) AS scheduled_amount
    FROM revenue_items i
    LEFT JOIN (SELECT rev_item_id, count(*) AS n FROM active GROUP BY ALL) USING (rev_item_id)
    LEFT JOIN lines USING (rev_item_id)
    WHERE i.status = 'A' AND i.row_deleted = 'N'
    GROUP BY ALL
)
SELECT rev_item_id, book,
    CASE
        WHEN forecast_count = 0 THEN 'no_forecast'
        WHEN forecast_count > 1 THEN 'several_forecasts'
        WHEN scheduled_amount <> coalesce(original_amount, 0) THEN 'amount_differs'
    END AS finding,
    forecast_count, line_count, original_amount, scheduled_amount,
    (scheduled_amount - coalesce(original_amount, 0))::DECIMAL(28, 2) AS difference
FROM items
WHERE finding IS NOT NULL
