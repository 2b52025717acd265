WITH charges AS (
    SELECT *,
        greatest(1, (
            SELECT count(*) FROM {{current_invoice_lines}} l
            WHERE l.account_id = c.account_id AND nullif(l.record_id, '') = c.record_id
        )) AS factor,
        count(*) OVER same_tax AS sharers,
        row_number() OVER same_tax AS sharer_no
    FROM {{charge_tax_match}} c
    WHERE account_id IN (SELECT account_id FROM billing_accounts)
    WINDOW same_tax AS (PARTITION BY account_id, tax_sync, batch_ts)
)
SELECT strftime(batch_ts, '%Y-%m') AS batch_month,
    count(*) AS charge_rows,
    count(*) FILTER (factor > 1) AS repeated_rows,
    count(*) FILTER (tax_charged = 'Y' AND sharers > 1) AS shared_tax_rows,
    coalesce(sum(charge_amount * factor), 0)::DECIMAL(28, 2) AS reported_charge,
    coalesce(sum(charge_amount), 0)::DECIMAL(28, 2) AS single_charge,
    coalesce(sum(charge_tax_amount * factor), 0)::DECIMAL(28, 2) AS reported_tax,
    coalesce(sum(charge_tax_amount) FILTER (sharer_no = 1), 0)::DECIMAL(28, 2) AS single_tax
FROM charges
GROUP BY ALL
