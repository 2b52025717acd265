-- Walks down from the roots one step at a time, so cycles are never reached.
WITH RECURSIVE entities AS (
    SELECT entity_id,
        min(related_entity_id) FILTER (related_entity_id <> entity_id) AS parent,
        coalesce(sum(line_amt), 0) AS amount
    FROM {{current_invoice_lines}}
    WHERE entity_id IS NOT NULL
    GROUP BY entity_id
), walk AS (
    SELECT c.entity_id, c.parent AS root_id, 1 AS depth,
        c.amount + coalesce(p.amount, 0) AS chain_amount
    FROM entities c
    LEFT JOIN entities p ON p.entity_id = c.parent
    WHERE c.parent IS NOT NULL AND p.parent IS NULL
    UNION ALL
    SELECT c.entity_id, w.root_id, w.depth + 1, w.chain_amount + c.amount
    FROM walk w
    JOIN entities c ON c.parent = w.entity_id
)
SELECT entity_id, root_id, depth, amount::DECIMAL(28, 2) AS amount,
    chain_amount::DECIMAL(28, 2) AS chain_amount
FROM entities
LEFT JOIN walk USING (entity_id)
WHERE parent IS NOT NULL
