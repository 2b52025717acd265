-- The serials that renewal_propensity scores, with what became of them.
SELECT serial_id, bool_or(year(created_ts) = 2024) AS renewed
FROM contract_versions
WHERE serial_id IS NOT NULL AND transaction_type IN ('N', 'R')
GROUP BY serial_id
HAVING bool_or(year(created_ts) = 2023)
