-- Amounts are in whole cents here, and (2 * n + d) // (2 * d) is n / d rounded.
WITH tiered AS (
    SELECT obligation_id, order_code, product_type, collection_code, udac, amount, start_date,
        end_date, coalesce(min(tier), 'UNK') AS tier
    FROM {{dated_obligations}}
    LEFT JOIN {{live_tiers}} USING (product_code, issue_num)
    WHERE alloc_map = 'O' AND status = 'C' AND exclude_n IS NULL AND order_code IS NOT NULL
        AND amount IS NOT NULL AND start_date <= end_date
    GROUP BY ALL
), weighed AS (
    SELECT tiered.*, (amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
        if(amount > 0.01, coalesce(median_amount, amount)::DECIMAL(28, 2) * 100, NULL)::HUGEINT
            AS weight
    FROM tiered
    LEFT JOIN {{standalone_price_study}} USING (collection_code, udac, tier)
), rounded AS (
    SELECT *,
        coalesce(
            (2 * weight * sum(cents) OVER sales + sum(weight) OVER sales)
                // (2 * sum(weight) OVER sales),
            cents
        ) AS rounded_share
    FROM weighed
    WINDOW sales AS (PARTITION BY order_code, weight IS NULL)
), shared AS (
    SELECT *,
        rounded_share + if(
            row_number() OVER (PARTITION BY order_code ORDER BY weight DESC, obligation_id) = 1,
            sum(cents - rounded_share) OVER (PARTITION BY order_code),
            0
        ) AS share
    FROM rounded
), years AS (
    SELECT *, end_date - start_date + 1 AS term,
        if(product_type = 'Y', term, least(make_date(y, 12, 31), end_date) - start_date + 1)
            AS elapsed,
        sign(cents) * ((2 * abs(cents) * elapsed + term) // (2 * term)) AS booked,
        sign(share) * ((2 * abs(share) * elapsed + term) // (2 * term)) AS restated
    FROM (
        SELECT *, unnest(generate_series(
            year(start_date), year(if(product_type = 'Y', start_date, end_date))
        )) AS y
        FROM shared
    )
)
SELECT obligation_id, y::INTEGER AS revenue_year, order_code,
    ((booked - lag(booked, 1, 0) OVER life)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
        AS booked_revenue,
    ((restated - lag(restated, 1, 0) OVER life)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
        AS restated_revenue
FROM years
WINDOW life AS (PARTITION BY obligation_id ORDER BY y)
