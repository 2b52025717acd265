-- The matches with pairs in force; `wins` marks a line's top score.
SELECT *, score = max(score) OVER (PARTITION BY journal_id) AS wins
FROM {{rule_matches}}
WHERE lapses_on > DATE '2024-12-04'
