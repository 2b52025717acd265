SELECT * FROM (
    SELECT obligation_id,
        unnest([
            if(start_date IS NULL, 'bad_start', NULL),
            if(end_date IS NULL, 'bad_end', NULL),
            if(end_date < start_date, 'end_before_start', NULL),
            if(amount IS NULL, 'no_amount', NULL),
            if(order_code IS NULL, 'no_order', NULL),
            if(serial_id IS NULL AND item_id IS NULL, 'no_contract_key', NULL),
            if(o.product_code IS NOT NULL AND o.issue_num IS NOT NULL AND p.issue_num IS NULL,
                'unknown_issue', NULL)
        ]) AS failed_check,
        source, amount
    FROM {{dated_obligations}} o
    LEFT JOIN product_issues p ON p.product_code = o.product_code AND p.issue_num = o.issue_num
)
WHERE failed_check IS NOT NULL
