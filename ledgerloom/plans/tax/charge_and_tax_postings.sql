SELECT j.journal_id, j.account_id, j.batch_ts, j.posting_date, j.acnt_type, j.charging_type,
    j.is_tax, j.signed_amount, e.record_id, e.product_code, e.issue_num, e.cr_dr_type, e.cr_dr_amt,
    if(j.is_tax, j.reason_code = 'SCTX',
        j.charging_type = 'ACC' AND j.reason_code IN ('SCRV', 'SCSA')) AS per_account,
    if(per_account AND NOT j.is_tax, 'SCADJ', j.reason_code) AS reason_code,
    CASE
        WHEN per_account THEN concat(j.account_id, 'SCTX')
        WHEN length(e.record_id) > 1 THEN e.record_id[2:15]
        ELSE if(j.is_tax, e.taxable_element_id, e.element_id)::VARCHAR
    END AS tax_sync
FROM {{distinct_journal_lines}} j
JOIN ar_elements e ON e.element_id = j.ar_entity_id AND e.account_id = j.account_id
WHERE j.batch_day >= DATE '2023-07-01' AND (j.is_charge OR j.is_tax)
