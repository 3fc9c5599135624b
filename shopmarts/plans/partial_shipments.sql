-- Current lines shipped only in part.
WITH cur_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY project, order_item_id ORDER BY version DESC) = 1),
lines AS (SELECT * FROM cur_lines WHERE is_last_edition = 1)
SELECT project, order_item_id, order_id, sku, qty_ordered, qty_shipped, qty_ordered - qty_shipped AS open_qty
FROM lines WHERE qty_shipped > 0 AND qty_shipped < qty_ordered
