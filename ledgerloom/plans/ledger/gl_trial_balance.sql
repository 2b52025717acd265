WITH months AS (
    SELECT account, batch_month, count(*) AS line_count,
        coalesce(sum(activity_amt) FILTER (is_debit), 0)::DECIMAL(28, 2) AS debit_amount,
        coalesce(sum(activity_amt) FILTER (NOT is_debit), 0)::DECIMAL(28, 2) AS credit_amount
    FROM {{line_accounts}}
    GROUP BY ALL
), opened AS (
    SELECT *, (
        SELECT coalesce(sum(e.debit_amount - e.credit_amount), 0)::DECIMAL(28, 2)
        FROM months e
        WHERE e.account = m.account AND e.batch_month < m.batch_month
    ) AS opening_balance
    FROM months m
)
SELECT account, batch_month, line_count, opening_balance, debit_amount, credit_amount,
    (opening_balance + debit_amount - credit_amount)::DECIMAL(28, 2) AS closing_balance
FROM opened
