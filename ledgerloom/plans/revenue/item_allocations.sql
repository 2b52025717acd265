SELECT *,
    bundle_id IS NOT NULL AND status = 'A' AND bundle_status = 'A' AND row_deleted = 'N'
        AND bundle_deleted = 'N' AS is_allocated,
    round(orig_amount::DECIMAL(24, 2) * coalesce(remaining_pct, 100) * 0.01, 2) AS remaining_amount
FROM (SELECT rev_item_id, unnest(allocations, recursive := true) FROM revenue_items)
