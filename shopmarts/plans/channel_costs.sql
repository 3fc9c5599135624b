-- All cost rows labelled by channel.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
cur_traffic AS (SELECT * FROM traffic_daily QUALIFY row_number() OVER (PARTITION BY store_name, date, source_medium ORDER BY version DESC) = 1),
cur_comm AS (SELECT * FROM affiliate_commissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
monthly AS (
  SELECT store_name,
         strftime(CASE WHEN year(created_at) = 2025 AND month(created_at) = 1 THEN created_at ELSE updated_at END, '%Y%m') AS yearmonth,
         CAST(sum(final_commission) AS DECIMAL(28,2)) AS commission
  FROM cur_comm GROUP BY 1, 2),
spread AS (
  SELECT m.store_name, d.date, CAST(0 AS BIGINT) AS clicks,
         CAST(CAST(CAST(m.commission * 100 AS HUGEINT) // CASE WHEN m.yearmonth = '202501' THEN 14 ELSE d.days_in_month END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS cost
  FROM monthly m JOIN date_parts d ON m.yearmonth = d.yearmonth
  WHERE d.date < DATE '2025-01-15'),
attributed AS (
  SELECT o.project, o.entity_id, o.status, g.store_group_nm AS store_name, o.last_increment_id,
         CAST(o.created_at AS DATE) AS created_at, CAST(o.shipment_created_at AS DATE) AS shipment_created_at,
         CAST(o.rma_created_at AS DATE) AS rma_created_at,
         CAST(o.subtotal + o.shipping_amount - o.discount_amount - o.giftcard_amount AS DECIMAL(18,2)) AS grand_total,
         o.utm_source || ' / ' || o.utm_medium AS source_medium,
         CASE
    WHEN lower(o.coupon_code) LIKE '%gfc%' THEN 'Get4Click'
    WHEN lower(o.coupon_code) LIKE '%g4c%' THEN 'Get4Click'
    WHEN lower(o.coupon_code) LIKE '%get4%' THEN 'Get4Click'
    WHEN lower(o.coupon_code) LIKE '%g4с%' THEN 'Get4Click'
    WHEN lower(o.coupon_code) LIKE '%gfс%' THEN 'Get4Click'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE '%addigital%' THEN 'Addigital'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'google / cpc' THEN 'Google Ads'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'yandex / cpc' THEN 'Яндекс.Директ'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'yamarket / teaser_cpc' THEN 'Яндекс.Маркет'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'advcake / cpa' THEN 'Advcake'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE '% / cpa' THEN 'CPA'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE '% / organic' THEN 'Органика'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'gr / email' THEN 'Рассылка'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'mytarget / cpc' THEN 'Таргетированная'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'flocktory / %' THEN 'Флоктори'
    WHEN o.utm_source || ' / ' || o.utm_medium LIKE 'cl-base / email' THEN 'Email'
    ELSE 'Остальное' END AS source,
         o.customer_id, o.created_at AS created_ts
  FROM cur_orders o LEFT JOIN store_groups g ON trim(o.store_name) = g.store_name
  WHERE g.store_group_nm != 'Other' AND o.project != 'luxe'),
coupon AS (
  SELECT store_name, created_at AS date, CAST(0 AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN status IN ('canceled', 'closed') THEN 0
                       ELSE CAST(CAST(grand_total * 100 AS HUGEINT) * (CASE WHEN store_name = 'Kormix' THEN 6 ELSE 4 END) // 100 AS DECIMAL(38,0)) / 100 END) AS DECIMAL(28,2)) AS cost
  FROM attributed WHERE source = 'Get4Click' GROUP BY 1, 2),
click AS (
  SELECT store_name, date, source_medium, sessions AS clicks, CAST(sessions * 5.00 AS DECIMAL(18,2)) AS cost
  FROM cur_traffic WHERE source_medium LIKE '%addigital%'),
spend AS (
  SELECT feed, store_name, date, clicks, cost FROM ad_spend
  QUALIFY row_number() OVER (PARTITION BY feed, store_name, date ORDER BY version DESC) = 1),
costs AS (
  SELECT CASE feed WHEN 0 THEN 'Яндекс.Директ' WHEN 1 THEN 'Google Ads' WHEN 2 THEN 'Яндекс.Маркет' END AS source,
         store_name, date, clicks, CAST(cost AS DECIMAL(28,2)) AS cost FROM spend WHERE feed IN (0, 1, 2)
  UNION ALL SELECT 'Advcake', store_name, date, clicks, CAST(cost AS DECIMAL(28,2)) FROM spread
  UNION ALL SELECT 'Get4Click', store_name, date, clicks, cost FROM coupon
  UNION ALL SELECT 'Addigital', store_name, date, clicks, CAST(cost AS DECIMAL(28,2)) FROM click)
SELECT * FROM costs
