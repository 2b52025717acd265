WITH per_line AS (
    SELECT * EXCLUDE (score, lapses_on, wins), max(score) AS score
    FROM {{current_matches}}
    GROUP BY ALL
), placed AS (
    SELECT *, (dense_rank() OVER (PARTITION BY journal_id ORDER BY score DESC))::INTEGER AS place
    FROM per_line
)
SELECT logical_acnt, acnt_type, acnt_sub_type, charging_type, payment_method, reason_code,
    deposit_bank, business_entity, section_category, product_type, channel_code,
    rule_id, gl_physical_acnt, score, place, count(*) AS line_count
FROM placed
GROUP BY ALL
