WITH scheduled AS (
    SELECT forecast_line_id, coalesce(trx_amount, 0) AS due
    FROM forecast_lines
    WHERE status = 'JE' AND row_deleted = 'N'
), posted AS (
    SELECT forecast_line_id, count(*) AS entries, coalesce(sum(-signed_transactional), 0) AS earned
    FROM {{live_entries}}
    WHERE acct_type = 'SALES' AND forecast_line_id IS NOT NULL
    GROUP BY ALL
)
SELECT forecast_line_id,
    if(earned IS NULL, 'not_in_ledger', if(due IS NULL, 'not_in_schedule', 'amount_differs'))
        AS finding,
    coalesce(entries, 0) AS entry_count,
    coalesce(due, 0) AS scheduled_amount,
    coalesce(earned, 0)::DECIMAL(28, 2) AS posted_amount,
    (posted_amount - scheduled_amount)::DECIMAL(28, 2) AS difference
FROM scheduled FULL JOIN posted USING (forecast_line_id)
WHERE due IS DISTINCT FROM earned
