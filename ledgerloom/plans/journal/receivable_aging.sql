-- Settles debit by debit, oldest first.
WITH lines AS (
    SELECT account_id, signed_amount,
        DATE '2024-12-04' - batch_day AS age,
        sum(greatest(signed_amount, 0))
            OVER (PARTITION BY account_id ORDER BY batch_ts, journal_id) AS debits_so_far,
        sum(greatest(-signed_amount, 0)) OVER (PARTITION BY account_id) AS credits
    FROM {{distinct_journal_lines}}
    WHERE logical_acnt = 'AR' AND activity_amt IS NOT NULL AND batch_day < DATE '2024-12-04'
), settled AS (
    SELECT *, greatest(least(signed_amount, debits_so_far - credits), 0) AS unpaid FROM lines
)
SELECT account_id,
    coalesce(sum(unpaid) FILTER (age <= 30), 0)::DECIMAL(28, 2) AS days_0_30,
    coalesce(sum(unpaid) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 2) AS days_31_60,
    coalesce(sum(unpaid) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 2) AS days_61_90,
    coalesce(sum(unpaid) FILTER (age > 90), 0)::DECIMAL(28, 2) AS days_over_90,
    (sum(unpaid) - sum(signed_amount))::DECIMAL(28, 2) AS unapplied_credit,
    sum(signed_amount)::DECIMAL(28, 2) AS balance
FROM settled
GROUP BY account_id
HAVING balance <> 0
