-- Profile of each versioned source table.
WITH p AS (
SELECT 'shop_orders' AS table_name,
       CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT project, entity_id FROM shop_orders)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM shop_orders WHERE project IS NULL OR entity_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT project, entity_id, version FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes
UNION ALL
SELECT 'order_lines' AS table_name,
       CAST((SELECT count(*) FROM order_lines) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT project, order_item_id FROM order_lines)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM order_lines WHERE project IS NULL OR order_item_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT project, order_item_id, version FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes
UNION ALL
SELECT 'shipment_lines' AS table_name,
       CAST((SELECT count(*) FROM shipment_lines) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shipment_lines)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT project, shipment_item_id FROM shipment_lines)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM shipment_lines WHERE project IS NULL OR shipment_item_id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT project, shipment_item_id, version FROM (SELECT DISTINCT * FROM shipment_lines) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes
UNION ALL
SELECT 'return_lines' AS table_name,
       CAST((SELECT count(*) FROM return_lines) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM return_lines)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT project, id FROM return_lines)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM return_lines WHERE project IS NULL OR id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT project, id, version FROM (SELECT DISTINCT * FROM return_lines) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes
UNION ALL
SELECT 'traffic_daily' AS table_name,
       CAST((SELECT count(*) FROM traffic_daily) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_daily)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT store_name, date, source_medium FROM traffic_daily)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM traffic_daily WHERE store_name IS NULL OR date IS NULL OR source_medium IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT store_name, date, source_medium, version FROM (SELECT DISTINCT * FROM traffic_daily) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes
UNION ALL
SELECT 'ad_spend' AS table_name,
       CAST((SELECT count(*) FROM ad_spend) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ad_spend)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT feed, store_name, date FROM ad_spend)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM ad_spend WHERE feed IS NULL OR store_name IS NULL OR date IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT feed, store_name, date, version FROM (SELECT DISTINCT * FROM ad_spend) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes
UNION ALL
SELECT 'affiliate_commissions' AS table_name,
       CAST((SELECT count(*) FROM affiliate_commissions) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM affiliate_commissions)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT id FROM affiliate_commissions)) AS BIGINT) AS keys,
       CAST((SELECT count(*) FROM affiliate_commissions WHERE id IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT id, version FROM (SELECT DISTINCT * FROM affiliate_commissions) GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS clashes)
SELECT table_name, rows, distinct_rows, keys, distinct_rows - keys AS superseded, null_keys, clashes FROM p
