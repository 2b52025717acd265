WITH charges AS (
    SELECT order_id, item_id, start_date, count(*) AS line_count,
        coalesce(sum(line_amt), 0)::DECIMAL(28, 2) AS billed_amount
    FROM {{current_invoice_lines}}
    WHERE record_type = 'CHG' AND order_id IS NOT NULL AND item_id IS NOT NULL
        AND start_date IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT c.order_id, c.item_id, start_date,
        CASE
            WHEN contract_id IS NULL THEN 'no_contract'
            WHEN transaction_type = 'C' OR status_name = 'Completed - Cancelled' THEN 'cancelled'
            WHEN transaction_amount IS NULL THEN 'no_rate'
            WHEN billed_amount > transaction_amount THEN 'overbilled'
            WHEN billed_amount < transaction_amount THEN 'underbilled'
        END AS finding,
        line_count, billed_amount, contract_id, transaction_amount AS contract_amount,
        (billed_amount - transaction_amount)::DECIMAL(28, 2) AS difference
    FROM charges c
    LEFT JOIN (SELECT * FROM contract_versions WHERE status = 'P') v
        ON v.order_id = c.order_id AND v.item_id = c.item_id AND v.created_ts::DATE <= start_date
    QUALIFY row_number() OVER (
        PARTITION BY c.order_id, c.item_id, start_date ORDER BY contract_id DESC
    ) = 1
)
SELECT * FROM judged WHERE finding IS NOT NULL
