-- Each step of the recursion is the whole table as one more yearly review leaves it.
WITH RECURSIVE marked AS {{marked_versions}}, lines AS (
    SELECT o.*,
        try_cast(regexp_extract(revenue_start, '^[0-9]{4}') AS INTEGER) AS first_year,
        try_cast(regexp_extract(revenue_end, '^[0-9]{4}') AS INTEGER) AS last_year,
        CASE
            WHEN o.serial_id IN (SELECT serial_id FROM marked) THEN TIMESTAMP '0001-01-01'
            WHEN o.serial_id IS NULL THEN first_marked
        END AS marked_since
    FROM obligations o
    LEFT JOIN (
        SELECT product_code, issue_num, item_id, udac, min(created_ts) AS first_marked
        FROM marked
        WHERE status = 'P'
        GROUP BY ALL
    ) USING (product_code, issue_num, item_id, udac)
), reviews(y, obligation_id, review_year) AS (
    SELECT 2020, obligation_id, NULL::INTEGER FROM obligations
    UNION ALL
    SELECT y + 1, obligation_id, if(
        is_candidate AND marked_since <= make_date(y, 12, 31) AND sum(amount) OVER (
            PARTITION BY is_candidate, product_code, issue_num, udac, order_id, item_id
        ) <> 0,
        y,
        review_year
    )
    FROM (
        SELECT *,
            is_base AND review_year IS NULL AND exclude_n IS NULL AND product_type = 'Y'
                AND source = 'KGEN' AND coalesce(is_coupon, 'N') = 'N'
                AND bool_or(is_base AND is_active) OVER (PARTITION BY order_code) AS is_candidate
        FROM (
            SELECT *,
                alloc_map = 'O' AND status = 'C' AND order_code IS NOT NULL
                    AND created_ts <= make_date(y + 1, 1, 31) AS is_base,
                (product_type = 'Y' AND first_year = y)
                    OR (product_type <> 'Y' AND y BETWEEN first_year AND last_year) AS is_active
            FROM reviews JOIN lines USING (obligation_id)
            WHERE y <= 2024
        )
    )
)
SELECT obligation_id, review_year,
    if(review_year IS NULL, exclude_n, 'Y') AS exclude_n,
    if(review_year IS NULL, source_flag, 'Y') AS source_flag,
    if(
        review_year IS NULL,
        source_reason,
        if(source_reason <> '', source_reason || '; ', '') || 'Autorenewal'
    ) AS source_reason
FROM reviews JOIN obligations USING (obligation_id)
WHERE y = 2025
