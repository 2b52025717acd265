SELECT c.batch_ts, c.posting_date, c.acnt_type,
    coalesce(a.community_name, 'UNK') AS cust_city,
    coalesce(a.state_abbr, 'UNK') AS cust_state,
    coalesce(a.zip_five, 'UNK') AS cust_zip,
    p.state_abbr AS print_state, l.udac, c.product_code, c.charging_type, c.reason_code,
    c.tax_charged,
    sum(c.charge_amount)::DECIMAL(28, 2) AS charge_amount,
    sum(-c.je_amount)::DECIMAL(28, 2) AS je_amount,
    sum(c.charge_tax_amount)::DECIMAL(28, 2) AS charge_tax_amount,
    sum(-c.je_tax_amount)::DECIMAL(28, 2) AS je_tax_amount
FROM {{charge_tax_match}} c
JOIN billing_accounts a USING (account_id)
LEFT JOIN product_issues p USING (product_code, issue_num)
LEFT JOIN {{current_invoice_lines}} l
    ON l.account_id = c.account_id AND nullif(l.record_id, '') = c.record_id
GROUP BY ALL
