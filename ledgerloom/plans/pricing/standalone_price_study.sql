WITH lines AS (
    SELECT obligation_id, collection_code, udac, amount, coalesce(min(tier), 'UNK') AS tier
    FROM obligations
    LEFT JOIN {{live_tiers}} USING (product_code, issue_num)
    WHERE collection_code IS NOT NULL AND udac IS NOT NULL AND ssp_use_flg = 0
        AND product_type NOT IN ('O', 'V') AND amount > 0.01
    GROUP BY ALL
), studies AS (
    SELECT collection_code, udac, tier, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM lines
    GROUP BY ALL
), quartiles AS (
    SELECT *,
        amounts[(n + 3) // 4] AS low_quartile,
        amounts[(n + 1) // 2] AS median_amount,
        amounts[(3 * n + 3) // 4] AS high_quartile
    FROM studies
)
SELECT collection_code, udac, tier, n AS line_count, low_quartile, median_amount, high_quartile,
    len(list_filter(amounts, lambda amount: amount
        BETWEEN 0.85 * median_amount::DECIMAL(28, 2) AND 1.15 * median_amount::DECIMAL(28, 2)
    )) AS lines_in_band
FROM quartiles
