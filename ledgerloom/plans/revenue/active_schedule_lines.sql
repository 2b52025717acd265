SELECT l.*, book, account_id, alloc_map, product_type, udac, source
FROM {{labelled_schedule_lines}} l
JOIN revenue_items i USING (rev_item_id)
SEMI JOIN (SELECT * FROM {{item_forecasts}} WHERE status = 'A' AND row_deleted = 'N')
    USING (rev_item_id, forecast_no)
WHERE i.status = 'A' AND i.row_deleted = 'N'
