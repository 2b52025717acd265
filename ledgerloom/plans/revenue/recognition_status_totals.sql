SELECT book, recognition_label,
    count(*) AS line_count,
    count(DISTINCT rev_item_id) AS item_count,
    coalesce(sum(trx_amount), 0)::DECIMAL(28, 2) AS amount
FROM {{labelled_schedule_lines}}
JOIN revenue_items i USING (rev_item_id)
SEMI JOIN (SELECT * FROM {{item_forecasts}} WHERE row_deleted = 'N')
    USING (rev_item_id, forecast_no)
WHERE i.row_deleted = 'N'
GROUP BY ALL
