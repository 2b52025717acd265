WITH latest AS (
    SELECT file_seq_num, strftime(created_ts, '%Y-%m') AS load_month
    FROM invoice_files
    WHERE file_status = 'LC'
    QUALIFY rank() OVER (PARTITION BY file_seq_num ORDER BY version_num DESC) = 1
)
SELECT load_month, left(invoice_id, 3) AS invoice_type, invoice_id, account_id, record_id,
    last_version_ind, record_status, line_id, related_entity_id, record_type, udac, line_amt,
    product_code, issue_num, account_sub_type, adj_reason_code, item_id, order_id, cr_dr_type,
    product_type, start_date, end_date, invoice_date
FROM latest
JOIN invoice_lines USING (file_seq_num)
JOIN billing_accounts USING (account_id)
WHERE load_month = '2024-11' AND last_version_ind = 'Y'
