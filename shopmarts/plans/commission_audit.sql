WITH orders AS (
  SELECT o.*, status NOT IN ('canceled', 'closed') AS live, g.store_group_nm FROM
    (SELECT *, row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) AS place FROM shop_orders) o
    LEFT JOIN store_groups g ON g.store_name = trim(o.store_name) WHERE place = 1
), claims AS (
  SELECT *, count(*) OVER (PARTITION BY order_increment_id) AS claims FROM
    (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS place FROM affiliate_commissions) WHERE place = 1
)
SELECT id, any_value(c.store_name) AS store_name, any_value(order_increment_id) AS order_increment_id, any_value(final_commission) AS final_commission,
       count(entity_id) AS orders,
       coalesce(sum(subtotal + shipping_amount - discount_amount - giftcard_amount) FILTER (live), 0) AS order_net, any_value(claims) AS claims,
       CASE WHEN count(entity_id) = 0 THEN 'unknown order' WHEN NOT coalesce(bool_or(live), false) THEN 'canceled order'
            WHEN coalesce(bool_or(live AND store_group_nm = trim(c.store_name)), false) THEN 'matched' ELSE 'other store' END AS verdict
FROM claims c LEFT JOIN orders ON last_increment_id = order_increment_id GROUP BY id
