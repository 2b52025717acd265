SELECT file_seq_num, invoice_id, account_id, version_num,
    count(*) AS line_count,
    coalesce(sum(line_amt), 0)::DECIMAL(28, 2) AS amount
FROM invoice_lines
JOIN (
    SELECT file_seq_num, max(version_num) AS version_num
    FROM invoice_files
    WHERE file_status = 'LC'
    GROUP BY file_seq_num
) USING (file_seq_num, version_num)
GROUP BY ALL
