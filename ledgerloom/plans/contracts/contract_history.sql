-- Within a run of equal terms, the two row numbers keep a constant distance.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY source, item_id ORDER BY contract_id) - row_number() OVER (
            PARTITION BY source, item_id, udac, transaction_amount, contract_term
            ORDER BY contract_id
        ) AS run
    FROM (SELECT DISTINCT * FROM contract_versions WHERE status = 'P' AND item_id IS NOT NULL)
), spells AS (
    SELECT source, item_id, udac, transaction_amount, contract_term, run,
        min(contract_id) AS first_contract_id,
        count(*) AS version_count,
        first(created_ts ORDER BY contract_id) AS valid_from
    FROM runs
    GROUP BY ALL
)
SELECT source, item_id, (row_number() OVER item)::INTEGER AS spell_no, udac, transaction_amount,
    contract_term, first_contract_id, version_count, valid_from,
    lead(valid_from) OVER item AS valid_to
FROM spells
WINDOW item AS (PARTITION BY source, item_id ORDER BY first_contract_id)
