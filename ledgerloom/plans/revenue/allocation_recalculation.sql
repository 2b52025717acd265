-- Works in whole cents.
WITH places AS (
    SELECT bundle_id, rev_item_id,
        (100 * coalesce(sum(remaining_amount), 0))::HUGEINT AS brought,
        (100 * sum(greatest(fmv, 0)))::HUGEINT AS fair,
        (100 * coalesce(sum(alloc_amount), 0))::HUGEINT AS held
    FROM {{item_allocations}}
    WHERE is_allocated AND excluded IS DISTINCT FROM 'Y'
    GROUP BY ALL
), pooled AS (
    SELECT *, sum(brought) OVER bundle AS pool, sum(fair) OVER bundle AS whole
    FROM places
    WINDOW bundle AS (PARTITION BY bundle_id)
), shares AS (
    SELECT *,
        if(whole = 0, brought, sign(pool) * ((2 * abs(pool) * fair + whole) // (2 * whole))) AS part
    FROM pooled
), settled AS (
    SELECT *, part + if(
        row_number() OVER (PARTITION BY bundle_id ORDER BY fair DESC, rev_item_id) = 1,
        pool - sum(part) OVER (PARTITION BY bundle_id), 0
    ) AS due
    FROM shares
)
SELECT bundle_id, rev_item_id,
    (brought * 0.01)::DECIMAL(28, 2) AS amount_to_allocate,
    (fair * 0.01)::DECIMAL(28, 2) AS weight,
    (held * 0.01)::DECIMAL(28, 2) AS stored_amount,
    (due * 0.01)::DECIMAL(28, 2) AS recalculated_amount,
    ((held - due) * 0.01)::DECIMAL(28, 2) AS difference
FROM settled
