-- Current traffic rows after restatements.
WITH cur_traffic AS (SELECT * FROM traffic_daily QUALIFY row_number() OVER (PARTITION BY store_name, date, source_medium ORDER BY version DESC) = 1)
SELECT * FROM cur_traffic
