-- The counts that heavy_accounts estimates, for every account.
SELECT batch_month, account_id,
    count(*) AS account_rows,
    sum(count(*)) OVER (PARTITION BY batch_month) AS month_rows
FROM (SELECT *, strftime(batch_ts, '%Y-%m') AS batch_month FROM journal_lines)
GROUP BY batch_month, account_id
