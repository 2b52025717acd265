SELECT * FROM invoice_lines WHERE coalesce(last_version_ind, 'Y') = 'Y'
