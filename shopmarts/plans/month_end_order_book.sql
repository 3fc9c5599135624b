WITH ends AS (
  SELECT DISTINCT yearmonth, CAST(last_day(date) + INTERVAL 1 DAY AS TIMESTAMP) AS t FROM date_parts WHERE last_day(date) < DATE '2025-01-15'
), standing AS (
  SELECT yearmonth, o.*, row_number() OVER (PARTITION BY yearmonth, project, entity_id ORDER BY version DESC) AS place
  FROM ends JOIN shop_orders o ON o.updated_at < t
)
SELECT yearmonth, trim(store_name) AS store_name, status, count(*) AS orders,
       sum(subtotal + shipping_amount - discount_amount - giftcard_amount) AS value, min(CAST(created_at AS DATE)) AS oldest
FROM standing WHERE place = 1 AND status NOT IN ('canceled', 'closed', 'complete') GROUP BY ALL
