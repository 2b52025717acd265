WITH due AS (
    SELECT forecast_line_id, rev_item_id, book, trx_amount, due_month,
        if(recognition_date <= DATE '2024-11-30', DATE '2024-11-30', DATE '2024-12-31') AS closed
    FROM {{active_schedule_lines}}
    ANTI JOIN {{live_entries}} USING (forecast_line_id)
    WHERE status = 'P' AND trx_amount IS NOT NULL AND recognition_date <= DATE '2024-12-31'
)
SELECT forecast_line_id, acct_type, rev_item_id, book, closed AS je_date,
    strftime(closed, '%Y%m') || if(due_month < strftime(closed, '%Y%m'), '-C', '-R')
        AS recognition_label,
    if(trx_amount < 0, reversed_side, usual_side) AS entry_type,
    abs(trx_amount) AS amount
FROM due, (VALUES ('DR', 'D', 'C'), ('SALES', 'C', 'D')) sides(acct_type, usual_side, reversed_side)
