SELECT account_id,
    count(DISTINCT rev_item_id) AS item_count,
    sum(if(due <= '2024-11-30', amount, 0))::DECIMAL(28, 2) AS overdue_amount,
    sum(if(due BETWEEN '2024-12-01' AND '2025-11-30', amount, 0))::DECIMAL(28, 2)
        AS year_one_amount,
    sum(if(due BETWEEN '2025-12-01' AND '2026-11-30', amount, 0))::DECIMAL(28, 2)
        AS year_two_amount,
    sum(if(due >= '2026-12-01', amount, 0))::DECIMAL(28, 2) AS later_amount,
    sum(if(due IS NULL, amount, 0))::DECIMAL(28, 2) AS undated_amount,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT *, recognition_date AS due, coalesce(trx_amount, 0) AS amount
    FROM {{pending_schedule_lines}}
)
GROUP BY account_id
