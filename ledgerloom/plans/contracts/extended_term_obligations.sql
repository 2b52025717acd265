WITH cycles AS (
    SELECT product_code, issue_num, max(billing_cycle) AS billing_cycle
    FROM {{latest_product_versions}}
    GROUP BY ALL
), prices AS (
    SELECT source, item_id, transaction_amount
    FROM contract_versions
    WHERE status = 'P'
    QUALIFY row_number() OVER (PARTITION BY source, item_id ORDER BY contract_id DESC) = 1
)
SELECT obligation_id, source, status, order_id, item_id,
    (31 * date_diff('month', start_date, end_date + 1) + if(
        day(start_date + 1) = 1 AND day(end_date + 2) = 1, 0, day(end_date + 1) - day(start_date)
    )) / 31 AS life_months,
    billing_cycle, transaction_amount,
    (transaction_amount::DECIMAL(28, 2) * billing_cycle)::DECIMAL(28, 2) AS cycle_amount,
    amount, amount = 12 * transaction_amount::DECIMAL(28, 2) AS priced_as_year
FROM {{dated_obligations}}
LEFT JOIN cycles USING (product_code, issue_num)
LEFT JOIN prices USING (source, item_id)
WHERE product_type IN ('B', 'M', 'W', 'Y') AND (life_months > 12 OR billing_cycle > 12)
