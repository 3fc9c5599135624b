-- Orders, customers and value per normalized coupon code.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1)
SELECT lower(trim(coupon_code)) AS code, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(greatest((subtotal + shipping_amount - discount_amount - giftcard_amount), 0)) AS DECIMAL(28,2)) AS net,
       (lower(trim(coupon_code)) LIKE '%gfc%' OR lower(trim(coupon_code)) LIKE '%g4c%' OR lower(trim(coupon_code)) LIKE '%get4%'
        OR lower(trim(coupon_code)) LIKE '%g4с%' OR lower(trim(coupon_code)) LIKE '%gfс%') AS partner
FROM cur_orders WHERE coupon_code IS NOT NULL GROUP BY 1
