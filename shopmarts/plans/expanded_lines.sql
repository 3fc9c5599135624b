-- Lines joined to their movements.
WITH cur_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY project, order_item_id ORDER BY version DESC) = 1),
lines AS (SELECT * FROM cur_lines WHERE is_last_edition = 1),
moves AS (
  SELECT project, order_item_id, shipment_item_id, type, qty, created_at FROM (
    SELECT * FROM shipment_lines QUALIFY row_number() OVER (PARTITION BY project, shipment_item_id ORDER BY version DESC) = 1)
  WHERE type = 0
  UNION ALL
  SELECT project, order_item_id, id, 1, qty, created_at FROM (
    SELECT * FROM return_lines QUALIFY row_number() OVER (PARTITION BY project, id ORDER BY version DESC) = 1)),
expanded AS (
  SELECT l.*,
         m.shipment_item_id AS move_id, m.type AS move_type, m.qty AS m, m.created_at AS move_created,
         CASE WHEN m.project IS NULL THEN 'w/o shipment' WHEN m.type = 0 THEN 'shipment'
              WHEN m.type = 1 THEN 'rma' ELSE 'other' END AS kind
  FROM lines l LEFT JOIN moves m ON l.project = m.project AND l.order_item_id = m.order_item_id),
items AS (
  SELECT *,
         CASE WHEN move_id IS NULL OR move_id = 0 THEN '' ELSE CAST(move_id AS VARCHAR) END AS sid,
         CASE WHEN kind = 'w/o shipment' THEN qty_ordered ELSE m END AS q,
         CASE WHEN kind = 'w/o shipment' THEN 0 WHEN kind = 'shipment' THEN m WHEN kind = 'rma' THEN -m ELSE 0 END AS sq,
         CAST(CASE WHEN kind = 'rma' THEN -cost ELSE cost END AS DECIMAL(18,2)) AS signed_cost,
         CAST(created_at + INTERVAL 3 HOUR AS DATE) AS order_day,
         CASE WHEN kind = 'w/o shipment' THEN NULL ELSE CAST(move_created + INTERVAL 3 HOUR AS DATE) END AS move_day,
         CASE WHEN kind = 'shipment' AND qty_shipped = 0 THEN CAST(0 AS DECIMAL(18,2))
              WHEN kind = 'rma' AND qty_returned = 0 THEN CAST(0 AS DECIMAL(18,2))
              WHEN kind = 'shipment' THEN CAST(CAST(CAST(row_total * 100 AS HUGEINT) * (m) // (qty_shipped) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
              WHEN kind = 'rma' THEN CAST(CAST(CAST(returned_amount * 100 AS HUGEINT) * (-m) // (qty_returned) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
              ELSE row_total END AS rt,
         CASE WHEN qty_shipped = 0 THEN CAST(0 AS DECIMAL(18,2))
              WHEN kind = 'shipment' THEN CAST(CAST(CAST(row_total_with_discount * 100 AS HUGEINT) * (m) // (qty_shipped) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
              WHEN kind = 'rma' THEN CAST(CAST(CAST(returned_amount * 100 AS HUGEINT) * (-m) // (qty_shipped) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
              ELSE row_total_with_discount END AS rtd
  FROM expanded),
prorated AS (
  SELECT *, CAST(signed_cost * q AS DECIMAL(18,2)) AS tc,
         CAST(CASE WHEN (kind = 'shipment' AND qty_shipped = 0) OR (kind = 'rma' AND qty_returned = 0) THEN 0
                   ELSE rtd - signed_cost * q END AS DECIMAL(18,2)) AS margin
  FROM items)
SELECT project, order_item_id, sid AS shipment_item_id, kind AS shipment_type, q AS qty, sq AS shipped_qty,
       signed_cost AS cost, order_day AS order_created_at, move_day AS shipment_created_at
FROM prorated
