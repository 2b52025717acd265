WITH items AS (
    SELECT contract_id, product_code, udac, transaction_amount AS sold,
        max(list_price) FILTER (list_price > 0) AS listed
    FROM {{contract_upsert}}
    LEFT JOIN {{live_prices}} USING (product_code, issue_num, udac)
    WHERE transaction_amount > 0 AND transaction_type IS DISTINCT FROM 'C'
        AND product_code IS NOT NULL AND udac IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, udac,
    count(*) AS item_count,
    count(listed) AS priced_count,
    coalesce(sum(sold) FILTER (listed IS NOT NULL), 0)::DECIMAL(28, 2) AS sold_amount,
    coalesce(sum(listed), 0)::DECIMAL(28, 2) AS list_amount,
    count(*) FILTER (sold > listed) AS above_list,
    sold_amount::DOUBLE / sum(listed)::DOUBLE AS price_ratio
FROM items
GROUP BY product_code, udac
