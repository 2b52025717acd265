WITH runs AS (
    SELECT DISTINCT batch_ts::DATE + 1 AS run_date,
        make_date(year(run_date) - if(month(batch_ts) >= 8, 1, 2), 7, 1) AS window_start
    FROM journal_lines
)
SELECT run_date, window_start,
    coalesce(sum(-signed_amount) FILTER (is_charge), 0)::DECIMAL(28, 2) AS charge_amount,
    coalesce(sum(-signed_amount) FILTER (is_tax), 0)::DECIMAL(28, 2) AS tax_amount
FROM runs
JOIN {{distinct_journal_lines}} ON batch_day >= window_start AND batch_day < run_date
GROUP BY ALL
