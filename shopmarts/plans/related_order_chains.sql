-- Orders with related-order edges, their smallest reachable root and the hops to it.
WITH RECURSIVE
cur_orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1),
cur_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY project, order_item_id ORDER BY version DESC) = 1),
edges AS (
  SELECT DISTINCT a.project, a.last_increment_id AS src, b.last_increment_id AS dst
  FROM cur_lines l
  JOIN cur_orders a ON a.project = l.project AND a.entity_id = l.order_id
  JOIN cur_orders b ON b.project = l.project AND b.last_increment_id = l.related_order_increment_id
  WHERE l.is_last_edition = 1 AND l.related_order_increment_id IS NOT NULL AND l.related_order_increment_id != ''
    AND a.last_increment_id != b.last_increment_id),
nodes AS (SELECT DISTINCT project, src AS node FROM edges),
walk(project, start, node, hops) AS (
  SELECT project, src, dst, 1 FROM edges
  UNION
  SELECT w.project, w.start, e.dst, w.hops + 1
  FROM walk w JOIN edges e ON e.project = w.project AND e.src = w.node
  WHERE w.hops < (SELECT count(*) FROM nodes)),
reach AS (SELECT project, start, node, min(hops) AS hops FROM walk GROUP BY 1, 2, 3),
roots AS (
  SELECT r.project, r.start, r.node, r.hops FROM reach r
  WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.project = r.project AND n.node = r.node)),
best AS (SELECT project, start, min(node) AS root FROM roots GROUP BY 1, 2)
SELECT n.project, n.node AS last_increment_id, b.root AS root_increment_id,
       CAST((SELECT min(r.hops) FROM roots r WHERE r.project = n.project AND r.start = n.node AND r.node = b.root) AS INTEGER) AS hops
FROM nodes n LEFT JOIN best b ON b.project = n.project AND b.start = n.node
