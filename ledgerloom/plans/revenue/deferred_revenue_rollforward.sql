WITH entries AS (
    SELECT *,
        CASE entry_type WHEN 'C' THEN functional_amt WHEN 'D' THEN -functional_amt END AS worth
    FROM {{live_entries}}
    WHERE acct_type = 'DR' AND period_deleted = 'N'
        AND fiscal_year IS NOT NULL AND period_month IS NOT NULL
), periods AS (
    SELECT book, acct_str[1:5] AS business_unit, fiscal_year, period_month,
        coalesce(sum(worth) FILTER (forecast_line_id IS NULL), 0) AS billed,
        coalesce(sum(-worth) FILTER (forecast_line_id IS NOT NULL), 0) AS released
    FROM entries
    GROUP BY ALL
)
SELECT book, business_unit, fiscal_year, period_month,
    coalesce(sum(billed - released) OVER (
        PARTITION BY book, business_unit ORDER BY fiscal_year, period_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)::DECIMAL(28, 2) AS opening_balance,
    billed::DECIMAL(28, 2) AS billed_amount,
    released::DECIMAL(28, 2) AS released_amount,
    (opening_balance + billed - released)::DECIMAL(28, 2) AS closing_balance
FROM periods
