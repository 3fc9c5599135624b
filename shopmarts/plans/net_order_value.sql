-- Net value per current order, unfloored and floored at 0.
WITH cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1)
SELECT project, entity_id, CAST((subtotal + shipping_amount - discount_amount - giftcard_amount) AS DECIMAL(18,2)) AS net,
       CAST(greatest((subtotal + shipping_amount - discount_amount - giftcard_amount), 0) AS DECIMAL(18,2)) AS net_floored
FROM cur_orders
