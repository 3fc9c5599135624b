WITH lines AS (
  SELECT DISTINCT l.project, order_id, sku FROM
    (SELECT *, row_number() OVER (PARTITION BY project, order_item_id ORDER BY version DESC) AS place FROM order_lines) l
    JOIN (SELECT *, row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) AS latest FROM shop_orders) o
      ON o.project = l.project AND entity_id = order_id
  WHERE place = 1 AND is_last_edition = 1 AND latest = 1 AND status NOT IN ('canceled', 'closed') AND sku IS NOT NULL
), sold AS (SELECT sku, count(*) AS n FROM lines GROUP BY sku),
pairs AS (
  SELECT a.sku, b.sku AS companion_sku, count(*) AS baskets FROM lines a JOIN lines b USING (project, order_id) WHERE a.sku <> b.sku GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY baskets DESC, companion_sku) AS rank FROM pairs)
SELECT r.sku, rank, companion_sku, baskets, baskets / s.n AS share,
       baskets / s.n / (c.n / (SELECT count(DISTINCT (project, order_id)) FROM lines)) AS lift
FROM ranked r JOIN sold s ON s.sku = r.sku JOIN sold c ON c.sku = companion_sku WHERE rank <= 10
