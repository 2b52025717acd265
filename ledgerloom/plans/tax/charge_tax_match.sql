WITH postings AS {{charge_and_tax_postings}}, charges AS (
    SELECT batch_ts, posting_date, acnt_type, charging_type, reason_code, account_id, tax_sync,
        record_id, product_code, issue_num, cr_dr_type,
        sum(cr_dr_amt) AS billed, sum(signed_amount) AS journalled
    FROM postings
    WHERE NOT is_tax
    GROUP BY ALL
)
SELECT c.* EXCLUDE (billed, journalled),
    if(count(t.journal_id) > 0, 'Y', 'N') AS tax_charged,
    c.billed::DECIMAL(28, 2) AS charge_amount,
    c.journalled::DECIMAL(28, 2) AS je_amount,
    sum(t.cr_dr_amt)::DECIMAL(28, 2) AS charge_tax_amount,
    sum(t.signed_amount)::DECIMAL(28, 2) AS je_tax_amount
FROM charges c
LEFT JOIN (SELECT * FROM postings WHERE is_tax) t USING (account_id, tax_sync, batch_ts)
GROUP BY ALL
