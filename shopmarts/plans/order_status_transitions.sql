-- Status changes between consecutive versions of each order.
WITH v AS (SELECT DISTINCT project, entity_id, version, status FROM shop_orders),
p AS (SELECT project, entity_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS pos
      FROM v WINDOW w AS (PARTITION BY project, entity_id ORDER BY version, status))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT (project, entity_id)) AS BIGINT) AS orders
FROM p WHERE pos > 1 GROUP BY 1, 2
