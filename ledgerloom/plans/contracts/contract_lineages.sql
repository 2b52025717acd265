WITH RECURSIVE uses AS (
    SELECT DISTINCT item_id, serial_id FROM contract_versions WHERE item_id IS NOT NULL
), reach AS (
    SELECT item_id, item_id AS origin FROM uses
    UNION
    SELECT b.item_id, r.origin
    FROM reach r
    JOIN uses a ON a.item_id = r.item_id
    JOIN uses b ON b.serial_id = a.serial_id AND b.item_id > r.origin
), members AS (
    SELECT item_id, min(origin) AS lineage_id FROM reach GROUP BY item_id
)
SELECT *
FROM members
JOIN (
    SELECT lineage_id,
        count(DISTINCT item_id) AS item_count,
        count(DISTINCT serial_id) AS serial_count,
        min(created_ts) AS first_created_ts
    FROM members JOIN contract_versions USING (item_id)
    GROUP BY lineage_id
) USING (lineage_id)
