-- Per-order channel, unfloored value and key dates.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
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
  WHERE g.store_group_nm != 'Other' AND o.project != 'luxe')
SELECT * EXCLUDE (customer_id, created_ts) FROM attributed
