WITH live AS (
  SELECT *, date_trunc('month', created_at) AS month FROM
    (SELECT *, row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) AS place FROM shop_orders)
  WHERE place = 1 AND status NOT IN ('canceled', 'closed') AND customer_id <> '0' AND created_at IS NOT NULL
), firsts AS (SELECT project, customer_id, min(month) AS cohort FROM live GROUP BY ALL),
sizes AS (SELECT project, cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT project, strftime(cohort, '%Y%m') AS cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later, cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_size AS retention, count(*) AS orders,
       sum(subtotal + shipping_amount - discount_amount - giftcard_amount) AS net
FROM live JOIN firsts USING (project, customer_id) JOIN sizes USING (project, cohort) GROUP BY project, cohort, month, cohort_size
