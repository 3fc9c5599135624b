-- Days from shipment to delivery per store and delivery month.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
l AS (SELECT trim(store_name) AS store_name, strftime(delivery_date, '%Y%m') AS yearmonth,
             CAST(delivery_date - CAST(shipment_created_at AS DATE) AS INTEGER) AS lag
      FROM cur_orders WHERE shipment_created_at IS NOT NULL AND delivery_date IS NOT NULL)
SELECT store_name, yearmonth, CAST(count(*) AS BIGINT) AS orders, avg(lag) AS avg_lag,
       CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag
FROM l GROUP BY 1, 2
