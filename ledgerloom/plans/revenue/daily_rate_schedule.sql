-- Counts the term's days one by one.
WITH terms AS (
    SELECT row_number() OVER () AS term, rev_item_id, forecast_no, start_date,
        end_date - start_date + 1 AS all_days,
        (100 * original_amount::DECIMAL(28, 2))::HUGEINT AS cents
    FROM revenue_items i
    JOIN {{item_forecasts}} f USING (rev_item_id)
    WHERE i.status = 'A' AND i.row_deleted = 'N' AND original_amount IS NOT NULL
        AND f.status = 'A' AND f.row_deleted = 'N' AND start_date <= end_date
), months AS (
    SELECT terms.*, strftime(start_date + n::INTEGER, '%Y%m') AS accounting_period,
        count(*)::INTEGER AS days
    FROM terms, unnest(range(all_days)) AS _(n)
    GROUP BY ALL
), earnings AS (
    SELECT *, sign(cents) * (
        (2 * abs(cents) * sum(days) OVER (PARTITION BY term ORDER BY accounting_period) + all_days)
            // (2 * all_days)
    ) AS earned
    FROM months
)
SELECT rev_item_id, forecast_no, accounting_period, days,
    ((earned - lag(earned, 1, 0) OVER (PARTITION BY term ORDER BY accounting_period)) * 0.01)
        ::DECIMAL(18, 2) AS amount,
    ((cents - earned) * 0.01)::DECIMAL(18, 2) AS deferred_amount
FROM earnings
