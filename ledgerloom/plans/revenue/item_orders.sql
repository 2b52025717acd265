SELECT DISTINCT rev_item_id, g.ext_id AS order_code
FROM revenue_items, unnest(group_links) AS _(g)
WHERE g.group_type = 'O' AND g.link_deleted = 'N' AND g.group_deleted = 'N' AND g.ext_id IS NOT NULL
