WITH postings AS {{charge_and_tax_postings}}
SELECT c.journal_id AS charge_journal_id, t.journal_id AS tax_journal_id, account_id, batch_ts,
    tax_sync, -c.signed_amount AS charge_amount, -t.signed_amount AS tax_amount
FROM postings c
JOIN postings t USING (account_id, tax_sync, batch_ts)
WHERE NOT c.is_tax AND t.is_tax
