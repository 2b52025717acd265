WITH versions AS (
    SELECT DISTINCT file_seq_num, version_num FROM invoice_lines
), reloads AS (
    SELECT a.file_seq_num, a.version_num, max(b.version_num) AS previous_version
    FROM versions a
    JOIN versions b ON b.file_seq_num = a.file_seq_num AND b.version_num < a.version_num
    GROUP BY ALL
), amounts AS (
    SELECT file_seq_num, version_num, entity_id,
        sum(coalesce(line_amt, 0))::DECIMAL(28, 2) AS amount
    FROM invoice_lines
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT r.*, entity_id, amount AS old_amount
    FROM reloads r
    JOIN amounts a ON a.file_seq_num = r.file_seq_num AND a.version_num = r.previous_version
), later AS (
    SELECT r.*, entity_id, amount AS new_amount
    FROM reloads r
    JOIN amounts USING (file_seq_num, version_num)
)
SELECT file_seq_num, version_num, entity_id, previous_version,
    if(old_amount IS NULL, 'added', if(new_amount IS NULL, 'dropped', 'changed')) AS change,
    old_amount, new_amount
FROM earlier
FULL JOIN later USING (file_seq_num, version_num, previous_version, entity_id)
WHERE old_amount IS DISTINCT FROM new_amount
