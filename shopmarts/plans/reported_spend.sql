-- Latest reported spend per feed, store group and day.
WITH spend AS (
  SELECT feed, store_name, date, clicks, cost FROM ad_spend
  QUALIFY row_number() OVER (PARTITION BY feed, store_name, date ORDER BY version DESC) = 1)
SELECT * FROM spend
