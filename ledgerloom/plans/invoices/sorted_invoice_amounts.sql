-- The amounts whose quantiles approx_invoice_quantiles estimates.
SELECT udac, year(invoice_date) AS invoice_year, list(line_amt ORDER BY line_amt) AS amounts
FROM invoice_lines
WHERE last_version_ind = 'Y' AND record_type = 'CHG' AND line_amt > 0
    AND udac IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
