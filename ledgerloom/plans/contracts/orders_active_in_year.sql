WITH lines AS (
    SELECT *,
        try_cast(regexp_extract(revenue_start, '^[0-9]{4}') AS INTEGER) AS first_year,
        try_cast(regexp_extract(revenue_end, '^[0-9]{4}') AS INTEGER) AS last_year
    FROM obligations
    WHERE alloc_map = 'O' AND status = 'C' AND order_code IS NOT NULL
        AND created_ts <= TIMESTAMP '2025-01-31'
)
SELECT obligation_id, order_code, product_type, amount,
    coalesce(
        (product_type = 'Y' AND first_year = 2021)
            OR (product_type <> 'Y' AND 2021 BETWEEN first_year AND last_year),
        false
    ) AS line_active
FROM lines
QUALIFY bool_or(line_active) OVER (PARTITION BY order_code)
