-- Customers and repeat customers per project and store group.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
o AS (SELECT c.project, g.store_group_nm AS store_group, c.customer_id
      FROM cur_orders c LEFT JOIN store_groups g ON trim(c.store_name) = g.store_name
      WHERE c.status NOT IN ('canceled', 'closed') AND c.customer_id != '0'),
pc AS (SELECT project, store_group, customer_id, count(*) AS n FROM o GROUP BY 1, 2, 3)
SELECT project, store_group, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_customers,
       CASE WHEN (count(*)) != 0 THEN CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS repeat_share
FROM pc GROUP BY 1, 2
