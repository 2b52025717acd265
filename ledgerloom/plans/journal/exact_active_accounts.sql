-- The counts that approx_active_accounts estimates.
SELECT coalesce(month, 'ALL') AS batch_month, activity_type,
    count(DISTINCT account_id) AS accounts,
    count(DISTINCT trans_id) AS transactions
FROM (SELECT *, strftime(batch_ts, '%Y-%m') AS month FROM journal_lines)
GROUP BY activity_type, ROLLUP (month)
