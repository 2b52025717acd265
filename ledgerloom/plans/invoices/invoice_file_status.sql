WITH files AS (
    SELECT file_seq_num,
        max(version_num) AS newest_version,
        max(version_num) FILTER (file_status = 'LC') AS loaded_version,
        last(created_ts ORDER BY version_num, created_ts) FILTER (file_status = 'LC') AS loaded_ts
    FROM invoice_files
    GROUP BY file_seq_num
), lines AS (
    SELECT files.*, line_amt,
        coalesce(version_num = loaded_version, false) AS loaded,
        coalesce(last_version_ind = 'Y', false) AS flagged
    FROM files
    LEFT JOIN invoice_lines USING (file_seq_num)
)
SELECT file_seq_num, newest_version, loaded_version, loaded_ts,
    count(*) FILTER (loaded) AS loaded_lines,
    count(*) FILTER (loaded AND NOT flagged) AS unflagged_lines,
    count(*) FILTER (flagged AND NOT loaded) AS stale_lines,
    coalesce(sum(line_amt) FILTER (flagged AND NOT loaded), 0)::DECIMAL(28, 2) AS stale_amount
FROM lines
GROUP BY ALL
