-- Best-selling products by shipped units per month (exact ranking).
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
  FROM items),
cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
ledger AS (
  SELECT p.project, CAST(p.order_item_id AS VARCHAR) AS order_item_id, p.sid AS shipment_item_id,
         p.attribute_set, p.business_group, p.is_gift, p.item_rule_ids, p.manufacturer, p.name,
         CAST(p.order_id AS VARCHAR) AS order_id, p.parent_group_product_sku, p.price, p.product_id,
         p.qty_returned, p.qty_shipped, p.retail_price, p.related_order_increment_id, p.sku, p.special_price,
         p.kind AS shipment_type, p.q AS qty, p.sq AS shipped_qty, p.signed_cost AS cost, p.rt AS row_total,
         p.rtd AS row_total_with_discount, p.order_day AS order_created_at, p.move_day AS shipment_created_at,
         d1.week_from_to AS order_week_from_to, d1.yearweek AS order_yearweek, d1.yearmonth AS order_yearmonth, d1.yearquarter AS order_yearquarter, d1.month_year AS order_month_year, d1.year AS order_year, d2.week_from_to AS shipment_week_from_to, d2.yearweek AS shipment_yearweek, d2.yearmonth AS shipment_yearmonth, d2.yearquarter AS shipment_yearquarter, d2.month_year AS shipment_month_year, d2.year AS shipment_year,
         o.city, o.complete_date, o.country_id, o.coupon_code, o.customer_group, o.customer_id, o.ext_type,
         o.last_order_id, o.partner_id, o.payment_method, o.region, o.rule_ids, o.shipping_description,
         o.shipping_method, o.shipping_type, o.staff_id, o.status, o.store_id, o.tags_customer, o.tags_order,
         o.utm_campaign, o.utm_content, o.utm_medium, o.utm_source, o.utm_term,
         p.rtd AS grand_total, p.tc AS total_cost, p.margin AS margin_rub, p.tc AS real_cost, p.tc AS fifo_cost,
         o.payment_method AS invoice_method, trim(o.store_name) AS store_name, o.delivery_date,
         d3.week_from_to AS delivery_week_from_to, d3.yearweek AS delivery_yearweek, d3.yearmonth AS delivery_yearmonth, d3.yearquarter AS delivery_yearquarter, d3.month_year AS delivery_month_year, d3.year AS delivery_year, DATE '2025-01-15' AS updated_at
  FROM prorated p
  JOIN cur_orders o ON p.project = o.project AND p.order_id = o.entity_id
  LEFT JOIN date_parts d1 ON p.order_day = d1.date
  LEFT JOIN date_parts d2 ON p.move_day = d2.date
  LEFT JOIN date_parts d3 ON o.delivery_date = d3.date),
published AS (
  SELECT * FROM ledger QUALIFY row_number() OVER (
    PARTITION BY project, store_name, status, last_order_id, order_item_id, shipment_item_id
    ORDER BY shipment_created_at DESC NULLS LAST, (shipment_type = 'rma') DESC, shipment_type, qty, shipped_qty,
             cost, row_total, row_total_with_discount) = 1),
u AS (SELECT order_yearmonth, sku, CAST(sum(qty) AS BIGINT) AS units FROM published WHERE shipment_type = 'shipment' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_yearmonth ORDER BY units DESC, sku) AS INTEGER) AS rank FROM u)
SELECT order_yearmonth, rank, sku, units FROM r WHERE rank <= 20
