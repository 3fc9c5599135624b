-- Fixed price per session on matching traffic.
WITH cur_traffic AS (SELECT * FROM traffic_daily QUALIFY row_number() OVER (PARTITION BY store_name, date, source_medium ORDER BY version DESC) = 1),
click AS (
  SELECT store_name, date, source_medium, sessions AS clicks, CAST(sessions * 5.00 AS DECIMAL(18,2)) AS cost
  FROM cur_traffic WHERE source_medium LIKE '%addigital%')
SELECT * FROM click
