-- Monthly commission spread over the days before the run date.
WITH cur_comm AS (SELECT * FROM affiliate_commissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
monthly AS (
  SELECT store_name,
         strftime(CASE WHEN year(created_at) = 2025 AND month(created_at) = 1 THEN created_at ELSE updated_at END, '%Y%m') AS yearmonth,
         CAST(sum(final_commission) AS DECIMAL(28,2)) AS commission
  FROM cur_comm GROUP BY 1, 2),
spread AS (
  SELECT m.store_name, d.date, CAST(0 AS BIGINT) AS clicks,
         CAST(CAST(CAST(m.commission * 100 AS HUGEINT) // CASE WHEN m.yearmonth = '202501' THEN 14 ELSE d.days_in_month END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS cost
  FROM monthly m JOIN date_parts d ON m.yearmonth = d.yearmonth
  WHERE d.date < DATE '2025-01-15')
SELECT * FROM spread
