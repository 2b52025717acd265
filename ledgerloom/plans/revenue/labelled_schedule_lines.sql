SELECT *,
    coalesce(strftime(recognition_date, '%Y%m'), '0') AS due_month,
    coalesce(strftime(je_date, '%Y%m'), '0') AS posted_month,
    if(actual_date IS NULL, due_month || '-F',
        posted_month || if(due_month < posted_month, '-C', '-R')) AS recognition_label
FROM forecast_lines
WHERE row_deleted = 'N'
