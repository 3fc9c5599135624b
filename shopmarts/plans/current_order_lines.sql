-- Current order lines of the current edition.
WITH cur_lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY project, order_item_id ORDER BY version DESC) = 1),
lines AS (SELECT * FROM cur_lines WHERE is_last_edition = 1)
SELECT * FROM lines
