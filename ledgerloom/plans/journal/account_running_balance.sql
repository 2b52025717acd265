SELECT journal_id, account_id, batch_ts,
    row_number() OVER statement AS line_no,
    coalesce(j.signed_amount, 0) AS signed_amount,
    (sum(coalesce(j.signed_amount, 0)) OVER statement)::DECIMAL(28, 2) AS balance
FROM {{distinct_journal_lines}} j
WHERE logical_acnt = 'AR'
WINDOW statement AS (PARTITION BY account_id ORDER BY batch_ts, journal_id)
