SELECT DISTINCT *,
    batch_ts::DATE AS batch_day,
    strftime(batch_ts, '%Y-%m') AS batch_month,
    coalesce(cr_dr_ind = 'DR', false) AS is_debit,
    CASE WHEN cr_dr_ind = 'DR' THEN activity_amt ELSE -activity_amt END AS signed_amount,
    logical_acnt = 'UNBILLED' AND activity_type IN ('CHGR', 'CHGW') AS is_charge,
    logical_acnt = 'TAX-LIAB' AS is_tax
FROM journal_lines
