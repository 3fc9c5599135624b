-- Distinct customers per trimmed store and order month (exact).
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1)
SELECT trim(store_name) AS store_name, strftime(created_at, '%Y%m') AS yearmonth,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM cur WHERE customer_id != '0' GROUP BY 1, 2
