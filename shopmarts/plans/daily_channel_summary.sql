-- Daily totals per store view, project and channel from the marketing mart.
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
  UNION ALL SELECT 'Addigital', store_name, date, clicks, CAST(cost AS DECIMAL(28,2)) FROM click),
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
  FROM cur_traffic),
classified AS (
  SELECT f.*, d.week_from_to, d.yearweek, d.yearmonth, d.yearquarter, d.month_year, d.year, d.days_in_month,
         CASE WHEN f.source_medium IS NULL THEN NULL
              WHEN strpos(f.source_medium, ' / ') = 0 THEN f.source_medium
              ELSE split_part(f.source_medium, ' / ', 1) END AS utm_source,
         CASE WHEN f.source_medium IS NULL THEN NULL
              WHEN strpos(f.source_medium, ' / ') = 0 THEN ''
              ELSE split_part(f.source_medium, ' / ', 2) END AS utm_medium,
         CASE
    WHEN f.source_medium LIKE 'yandex / cpc' THEN 'Яндекс.Директ'
    WHEN f.source_medium LIKE 'google / cpc' THEN 'Google Ads'
    WHEN f.source_medium LIKE 'yamarket / teaser_cpc' THEN 'Яндекс.Маркет'
    WHEN f.source_medium LIKE 'flocktory%' THEN 'Flocktory'
    WHEN f.source_medium LIKE '% / offsite' THEN 'Официальный сайт'
    WHEN f.source_medium LIKE '(direct) / (none)' THEN 'Прямые заходы'
    WHEN f.source_medium LIKE 'advcake / cpa' THEN 'Advcake'
    WHEN f.source_medium LIKE 'addigital_network / cpc' THEN 'Addigital'
    WHEN f.source_medium LIKE 'mytarget / cpc' THEN 'myTarget'
    WHEN f.source_medium LIKE 'sendpulse / push' THEN 'Push / SendPulse'
    WHEN f.source_medium LIKE 'share_basket / link' THEN 'Share Basket'
    WHEN f.source_medium LIKE 'nadavi / teaser_cpc' THEN 'Nadavi'
    WHEN f.source_medium LIKE 'sendpulse / webpush' THEN 'SendPulse'
    WHEN f.source_medium LIKE 'vk / (not set)' THEN 'Вконтакте'
    WHEN f.source_medium LIKE 'google / organic' THEN 'Органика Google'
    WHEN f.source_medium LIKE 'yandex / organic' THEN 'Органика Яндекс'
    WHEN f.source_medium LIKE 'yandex.% / organic' THEN 'Органика Яндекс'
    WHEN f.source_medium LIKE 'yandex.% / referral' THEN 'Органика Яндекс'
    WHEN f.source_medium LIKE 'turbo_turbo / (not set)' THEN 'Турбо'
    WHEN f.source_medium LIKE '% / cpm' THEN 'CPM'
    WHEN f.source_medium LIKE '% / email' THEN 'Email'
    WHEN f.source_medium LIKE '% / cpc' THEN 'CPC'
    WHEN f.source_medium LIKE '% / cpa' THEN 'CPA'
    WHEN f.source_medium LIKE '% / referral' THEN 'Referral'
    WHEN f.source_medium LIKE '% / organic' THEN 'Органика'
    WHEN f.source_medium LIKE '% / teaser_cpc' THEN 'Teaser_cpc'
    WHEN f.source_medium LIKE '% / (not set)' THEN 'Not set'
    WHEN f.source_medium LIKE 'yandex_products / teaser_organic' THEN 'Yandex.Products'
    ELSE 'Остальное' END AS source
  FROM facts f LEFT JOIN date_parts d ON f.date = d.date),
rows AS (
  SELECT c.*,
         CASE WHEN c.store_name IS NULL THEN k.clicks ELSE 0 END AS clicks,
         CAST(CASE WHEN c.store_name IS NULL THEN k.cost ELSE 0 END AS DECIMAL(28,2)) AS cost
  FROM classified c LEFT JOIN costs k
    ON c.short_store_name = k.store_name AND lower(c.source) = lower(k.source) AND c.date = k.date),
mart AS (SELECT r.*, COALESCE(gv.view_name, 'Остальное') AS store_name_filter, sv.project
FROM rows r
LEFT JOIN group_views gv ON r.short_store_name = gv.store_group_nm
LEFT JOIN store_views sv ON COALESCE(gv.view_name, 'Остальное') = sv.name)
SELECT store_name_filter, project, date, source, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(grand_total) AS DECIMAL(28,2)) AS grand_total, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(cost) AS DECIMAL(28,2)) AS cost,
       CASE WHEN (sum(orders)) != 0 THEN CAST(sum(cost) AS DOUBLE) / CAST(sum(orders) AS DOUBLE) END AS cost_per_order
FROM mart GROUP BY 1, 2, 3, 4
