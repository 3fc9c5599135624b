-- Current lines whose order is not present in any version.
WITH cur_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY project, order_item_id ORDER BY version DESC) = 1),
lines AS (SELECT * FROM cur_lines WHERE is_last_edition = 1)
SELECT project, order_item_id, order_id, created_at FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.project = l.project AND o.entity_id = l.order_id)
