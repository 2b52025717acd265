-- Lists the selection points and looks up the posting under each.
WITH postings AS (
    SELECT entry_id, book, rev_item_id, je_id, functional_amt,
        (sum(abs(functional_amt)) OVER (PARTITION BY book ORDER BY entry_id))::DECIMAL(28, 2)
            AS cumulative_amount
    FROM {{live_entries}}
    WHERE acct_type = 'SALES' AND functional_amt <> 0
), points AS (
    SELECT unnest(generate_series(2500, max(cumulative_amount)::BIGINT, 5000)) AS point
    FROM postings
)
SELECT postings.*, count(*) AS hits
FROM postings
JOIN points ON point > cumulative_amount - abs(functional_amt) AND point <= cumulative_amount
GROUP BY ALL
