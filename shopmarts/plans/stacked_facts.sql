-- Order rows and session rows stacked.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
cur_traffic AS (SELECT * FROM traffic_daily QUALIFY row_number() OVER (PARTITION BY store_name, date, source_medium ORDER BY version DESC) = 1),
daily AS (
  SELECT trim(store_name) AS store_name, CAST(created_at AS DATE) AS date,
         utm_source || ' / ' || utm_medium AS source_medium,
         CAST(count(*) AS BIGINT) AS orders,
         CAST(sum(CASE WHEN shipment_created_at IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders_shipped,
         CAST(sum(greatest((subtotal + shipping_amount - discount_amount - giftcard_amount), 0)) AS DECIMAL(28,2)) AS grand_total,
         CAST(sum(CASE WHEN shipment_created_at IS NOT NULL THEN greatest((subtotal + shipping_amount - discount_amount - giftcard_amount), 0) ELSE 0 END) AS DECIMAL(28,2)) AS grand_total_shipped
  FROM cur_orders
  WHERE CAST(created_at AS DATE) >= DATE '2020-01-01' AND status NOT IN ('canceled', 'closed')
  GROUP BY 1, 2, 3),
facts AS (
  SELECT d.store_name, d.date, d.source_medium, d.orders, d.orders_shipped, d.grand_total, d.grand_total_shipped,
         CAST(0 AS BIGINT) AS sessions, CAST(0 AS BIGINT) AS users, CAST(0 AS BIGINT) AS new_users,
         CAST(0 AS BIGINT) AS pageviews, CAST(0 AS BIGINT) AS session_duration, g.store_group_nm AS short_store_name
  FROM daily d LEFT JOIN store_groups g ON d.store_name = g.store_name
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), date, source_medium, CAST(0 AS BIGINT), CAST(0 AS BIGINT),
         CAST(0 AS DECIMAL(28,2)), CAST(0 AS DECIMAL(28,2)), sessions, users, new_users, pageviews,
         session_duration, store_name
  FROM cur_traffic)
SELECT * FROM facts
