SELECT coalesce(strftime(create_date, '%Y%m'), '0')
        || coalesce(strftime(je_create_date, '%d'), '0') AS item_create_date,
    coalesce(strftime(je_date, '%Y%m%d'), '00') AS je_date,
    coalesce(strftime(trx_date, '%Y%m%d'), '00') AS trx_date,
    extract_date, code, acct_str[7:11] AS gl_account, e.book, source, je_id,
    acct_str[1:5] AS business_unit,
    if(forecast_line_id IS NULL, 'AR-UNEARNED', 'UNEARNED-REVENUE') AS je_type,
    acct_type, activity_type, coalesce(dept_code, '') AS dept_code,
    coalesce(invoice_id, '') AS invoice_id, customer_id, account_id,
    coalesce(item_id, '') AS item_id, coalesce(order_id, '') AS order_id, charge_type,
    coalesce(udac, '') AS udac, signed_transactional AS je_amount,
    coalesce(product_code, '') AS product_code, coalesce(issue_num, 0) AS issue_num,
    coalesce(reason_code, '') AS reason_code,
    coalesce(strftime(start_date, '%Y%m%d'), '00') AS start_date,
    coalesce(strftime(end_date, '%Y%m%d'), '00') AS end_date,
    trunc(term_days)::INTEGER AS term_days, product_type, account_type, account_sub_type,
    i.status AS item_status
FROM {{live_entries}} e
JOIN revenue_items i USING (rev_item_id)
JOIN {{item_forecasts}} USING (rev_item_id)
LEFT JOIN (
    SELECT rev_item_id, if(g.group_deleted = 'N', g.ext_id, NULL) AS customer_id
    FROM revenue_items, unnest(group_links) AS _(g)
    WHERE g.group_type = 'C' AND g.link_deleted = 'N'
) USING (rev_item_id)
WHERE e.book = 'STD' AND DATE '2024-11-30' BETWEEN period_start AND period_end
    AND i.row_deleted = 'N' AND source = 'KGEN' AND product_type IN ('V', 'R', 'H', 'S')
    AND activity_type IS NOT NULL
