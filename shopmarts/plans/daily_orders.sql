-- Orders and value per trimmed store, day and source/medium.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
daily AS (
  SELECT trim(store_name) AS store_name, CAST(created_at AS DATE) AS date,
         utm_source || ' / ' || utm_medium AS source_medium,
         CAST(count(*) AS BIGINT) AS orders,
         CAST(sum(CASE WHEN shipment_created_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders_shipped,
         CAST(sum(greatest((subtotal + shipping_amount - discount_amount - giftcard_amount), 0)) AS DECIMAL(28,2)) AS grand_total,
         CAST(sum(CASE WHEN shipment_created_at IS NOT NULL THEN greatest((subtotal + shipping_amount - discount_amount - giftcard_amount), 0) ELSE 0 END) AS DECIMAL(28,2)) AS grand_total_shipped
  FROM cur_orders
  WHERE CAST(created_at AS DATE) >= DATE '2020-01-01' AND status NOT IN ('canceled', 'closed')
  GROUP BY 1, 2, 3)
SELECT * FROM daily
