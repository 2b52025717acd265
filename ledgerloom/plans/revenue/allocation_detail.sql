WITH windows AS (
    SELECT order_code, bundle_id,
        coalesce(strftime(begin_date, '%Y%m%d'), '00') AS begin_date,
        strftime(end_date, '%Y%m%d') AS end_date,
        alloc_option
    FROM {{allocation_windows}}
)
SELECT * EXCLUDE (trx_amount) FROM (
    SELECT DISTINCT w.*, code, source, account_id,
        coalesce(item_id, '') AS item_id, coalesce(order_id, '') AS order_id, charge_type,
        coalesce(udac, '') AS udac, coalesce(product_code, '') AS product_code,
        coalesce(issue_num, 0) AS issue_num, trunc(i.term_days)::INTEGER AS item_term_days,
        coalesce(strftime(f.start_date, '%Y%m%d'), '00') AS forecast_start_date,
        coalesce(strftime(f.end_date, '%Y%m%d'), '00') AS forecast_end_date,
        coalesce(product_type, '') AS product_type, account_type, i.status AS item_status,
        original_amount, ssp_amount, excluded, orig_amount,
        if(excluded = 'Y', 0, coalesce(remaining_pct, 100))::DECIMAL(9, 4) AS remaining_pct,
        a.term_days AS allocation_term_days, fmv,
        if(excluded = 'Y', 0, remaining_amount)::DECIMAL(18, 2) AS amount_to_allocate,
        alloc_amount, a.trx_amount AS allocation_trx_amount,
        coalesce(strftime(l.recognition_date, '%Y%m%d'), '00') AS recognition_date,
        recognition_label,
        if(
            coalesce(strftime(if(actual_date IS NULL, l.recognition_date, je_date), '%Y%m%d'), '00')
                BETWEEN w.begin_date AND w.end_date,
            l.trx_amount, 0
        ) AS forecast_amount,
        l.status AS line_status, l.trx_amount
    FROM windows w
    JOIN {{item_orders}} USING (order_code)
    JOIN {{item_allocations}} a USING (rev_item_id, bundle_id)
    JOIN revenue_items i USING (rev_item_id)
    JOIN {{item_forecasts}} f USING (rev_item_id)
    JOIN {{labelled_schedule_lines}} l USING (rev_item_id, forecast_no)
    WHERE i.row_deleted = 'N' AND a.row_deleted = 'N' AND f.row_deleted = 'N'
        AND code NOT LIKE '%.%'
)
