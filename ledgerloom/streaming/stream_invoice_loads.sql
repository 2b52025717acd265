SELECT file_seq_num, left(invoice_id, 3) AS invoice_type, version_num,
    count(*) AS line_count,
    count(DISTINCT invoice_id) AS invoice_count,
    coalesce(sum(line_amt), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT * FROM invoice_lines
    QUALIFY version_num = max(version_num) OVER (PARTITION BY file_seq_num)
)
GROUP BY ALL
