-- Spells out every month of every line, and the month after it at a rate of 0.
WITH lines AS (
    SELECT account_id,
        year(start_date) * 12 + month(start_date) - 1 AS first_month,
        date_diff('month', start_date, end_date) + 1 AS months,
        (amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        (sign(cents) * ((2 * abs(cents) + months) // (2 * months)))::DECIMAL(26, 0) * 0.01 AS rate
    FROM {{dated_obligations}}
    WHERE status = 'C' AND account_id IS NOT NULL AND amount IS NOT NULL AND start_date <= end_date
), levels AS (
    SELECT account_id, first_month + n AS month_no,
        greatest(sum(if(n < months, rate, 0)), 0) AS level
    FROM lines, unnest(range(months + 1)) AS _(n)
    GROUP BY ALL
), changes AS (
    SELECT a.month_no, a.level, coalesce(b.level, 0) AS was, a.level - was AS delta
    FROM levels a
    LEFT JOIN levels b ON b.account_id = a.account_id AND b.month_no = a.month_no - 1
)
SELECT printf('%04d-%02d', month_no // 12, month_no % 12 + 1) AS month,
    sum(if(was = 0, delta, 0))::DECIMAL(28, 2) AS new_amount,
    sum(if(was > 0 AND delta > 0, delta, 0))::DECIMAL(28, 2) AS expanded_amount,
    sum(if(level > 0 AND delta < 0, delta, 0))::DECIMAL(28, 2) AS reduced_amount,
    sum(if(level = 0, delta, 0))::DECIMAL(28, 2) AS lost_amount,
    sum(level)::DECIMAL(28, 2) AS closing_amount,
    count(*) FILTER (level > 0) AS active_accounts
FROM changes
GROUP BY month_no
HAVING bool_or(delta <> 0)
