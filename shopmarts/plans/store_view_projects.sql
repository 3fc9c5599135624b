-- Store view and owning project of every store group.
WITH groups AS (SELECT store_group_nm FROM store_groups UNION SELECT store_name FROM traffic_daily)
SELECT g.store_group_nm, COALESCE(gv.view_name, 'Остальное') AS view_name, sv.project
FROM groups g
LEFT JOIN group_views gv ON g.store_group_nm = gv.store_group_nm
LEFT JOIN store_views sv ON COALESCE(gv.view_name, 'Остальное') = sv.name
