-- Commissions booked in a different month from their creation month.
WITH cur_comm AS (SELECT * FROM affiliate_commissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1),
b AS (SELECT id, store_name, strftime(created_at, '%Y%m') AS created_month,
             strftime(CASE WHEN year(created_at) = 2025 AND month(created_at) = 1 THEN created_at ELSE updated_at END, '%Y%m') AS booked_month,
             final_commission FROM cur_comm)
SELECT * FROM b WHERE created_month != booked_month
