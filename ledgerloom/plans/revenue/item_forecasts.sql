SELECT rev_item_id, unnest(forecasts, recursive := true) FROM revenue_items
