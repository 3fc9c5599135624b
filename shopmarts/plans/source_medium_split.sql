-- Distinct source/medium keys split into source and medium.
WITH keys AS (
  SELECT source_medium FROM traffic_daily
  UNION SELECT utm_source || ' / ' || utm_medium FROM shop_orders)
SELECT source_medium,
       CASE WHEN strpos(source_medium, ' / ') = 0 THEN source_medium ELSE split_part(source_medium, ' / ', 1) END AS utm_source,
       CASE WHEN strpos(source_medium, ' / ') = 0 THEN '' ELSE split_part(source_medium, ' / ', 2) END AS utm_medium
FROM keys WHERE source_medium IS NOT NULL
