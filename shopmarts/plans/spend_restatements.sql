-- Ad-platform days restated by later loads: first against final reported figures (NULLs kept).
WITH d AS (SELECT DISTINCT * FROM ad_spend),
k AS (SELECT feed, store_name, date, CAST(count(DISTINCT version) AS BIGINT) AS versions,
             arg_min({'clicks': clicks, 'cost': cost}, version) AS first_fig,
             arg_max({'clicks': clicks, 'cost': cost}, version) AS final_fig
      FROM d GROUP BY 1, 2, 3 HAVING count(DISTINCT version) >= 2)
SELECT feed, store_name, date, versions, first_fig.clicks AS first_clicks, final_fig.clicks AS final_clicks,
       first_fig.cost AS first_cost, final_fig.cost AS final_cost,
       CAST(final_fig.cost - first_fig.cost AS DECIMAL(18,2)) AS cost_change
FROM k
