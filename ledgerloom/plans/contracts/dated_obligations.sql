-- Obligations with their revenue term as dates, null where the text is no valid yyyymmdd.
SELECT *,
    if(revenue_start SIMILAR TO '[0-9]{8}' AND revenue_start >= '0001',
        try_strptime(revenue_start, '%Y%m%d')::DATE, NULL) AS start_date,
    if(revenue_end SIMILAR TO '[0-9]{8}' AND revenue_end >= '0001',
        try_strptime(revenue_end, '%Y%m%d')::DATE, NULL) AS end_date
FROM obligations
