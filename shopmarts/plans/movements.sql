-- Current regular shipments and all current returns.
WITH moves AS (
  SELECT project, order_item_id, shipment_item_id, type, qty, created_at FROM (
    SELECT * FROM shipment_lines QUALIFY row_number() OVER (PARTITION BY project, shipment_item_id ORDER BY version DESC) = 1)
  WHERE type = 0
  UNION ALL
  SELECT project, order_item_id, id, 1, qty, created_at FROM (
    SELECT * FROM return_lines QUALIFY row_number() OVER (PARTITION BY project, id ORDER BY version DESC) = 1))
SELECT * FROM moves
