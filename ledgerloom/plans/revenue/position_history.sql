WITH periods AS (
    SELECT order_group, fiscal_year, period_month, sum(amount)::DECIMAL(28, 2) AS movement
    FROM {{position_movements}}
    WHERE fiscal_year IS NOT NULL AND period_month IS NOT NULL
    GROUP BY ALL
), balances AS (
    SELECT *, (sum(movement) OVER (
        PARTITION BY order_group ORDER BY fiscal_year, period_month
    ))::DECIMAL(28, 2) AS balance
    FROM periods
)
SELECT *,
    CASE sign(balance) WHEN 1 THEN 'Asset' WHEN -1 THEN 'Liability' ELSE 'Settled' END AS position,
    sign(balance) * lag(sign(balance), 1, 0)
        OVER (PARTITION BY order_group ORDER BY fiscal_year, period_month) = -1 AS flipped
FROM balances
