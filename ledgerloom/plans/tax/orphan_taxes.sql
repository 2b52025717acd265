WITH postings AS {{charge_and_tax_postings}}, charges AS (SELECT * FROM postings WHERE NOT is_tax)
SELECT journal_id, account_id, batch_ts, tax_sync,
    CASE
        WHEN tax_sync IS NULL THEN 'no_key'
        WHEN EXISTS (
            SELECT 1 FROM charges c WHERE c.account_id = t.account_id AND c.tax_sync = t.tax_sync
        ) THEN 'other_batch'
        ELSE 'no_charge'
    END AS cause,
    signed_amount
FROM postings t
ANTI JOIN charges USING (account_id, tax_sync, batch_ts)
WHERE t.is_tax
