-- The days that billing_forecast covers, with a naive forecast to measure it against.
WITH charges AS (
    SELECT coalesce(nullif(upper(trim(business_entity, ' ')), ''), 'UNK') AS entity,
        batch_day AS charged_on, batch_month, -signed_amount AS amount
    FROM {{distinct_journal_lines}}
    WHERE is_charge
)
SELECT entity, make_date(2024, 11, n) AS batch_day,
    coalesce(sum(amount) FILTER (charged_on = make_date(2024, 11, n)), 0) AS actual_amount,
    coalesce(sum(amount) FILTER (batch_month = '2024-10'), 0) / 31 AS october_mean
FROM charges, unnest(generate_series(1, 30)) AS _(n)
GROUP BY entity, n
HAVING min(batch_month) < '2024-11'
