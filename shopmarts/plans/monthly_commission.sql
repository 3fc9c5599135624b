-- Commission per store group and booking month.
WITH cur_comm AS (SELECT * FROM affiliate_commissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
monthly AS (
  SELECT store_name,
         strftime(CASE WHEN year(created_at) = 2025 AND month(created_at) = 1 THEN created_at ELSE updated_at END, '%Y%m') AS yearmonth,
         CAST(sum(final_commission) AS DECIMAL(28,2)) AS commission
  FROM cur_comm GROUP BY 1, 2)
SELECT * FROM monthly
