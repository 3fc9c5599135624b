-- Channel of each distinct traffic source/medium.
SELECT source_medium, CASE
    WHEN source_medium LIKE 'yandex / cpc' THEN 'Яндекс.Директ'
    WHEN source_medium LIKE 'google / cpc' THEN 'Google Ads'
    WHEN source_medium LIKE 'yamarket / teaser_cpc' THEN 'Яндекс.Маркет'
    WHEN source_medium LIKE 'flocktory%' THEN 'Flocktory'
    WHEN source_medium LIKE '% / offsite' THEN 'Официальный сайт'
    WHEN source_medium LIKE '(direct) / (none)' THEN 'Прямые заходы'
    WHEN source_medium LIKE 'advcake / cpa' THEN 'Advcake'
    WHEN source_medium LIKE 'addigital_network / cpc' THEN 'Addigital'
    WHEN source_medium LIKE 'mytarget / cpc' THEN 'myTarget'
    WHEN source_medium LIKE 'sendpulse / push' THEN 'Push / SendPulse'
    WHEN source_medium LIKE 'share_basket / link' THEN 'Share Basket'
    WHEN source_medium LIKE 'nadavi / teaser_cpc' THEN 'Nadavi'
    WHEN source_medium LIKE 'sendpulse / webpush' THEN 'SendPulse'
    WHEN source_medium LIKE 'vk / (not set)' THEN 'Вконтакте'
    WHEN source_medium LIKE 'google / organic' THEN 'Органика Google'
    WHEN source_medium LIKE 'yandex / organic' THEN 'Органика Яндекс'
    WHEN source_medium LIKE 'yandex.% / organic' THEN 'Органика Яндекс'
    WHEN source_medium LIKE 'yandex.% / referral' THEN 'Органика Яндекс'
    WHEN source_medium LIKE 'turbo_turbo / (not set)' THEN 'Турбо'
    WHEN source_medium LIKE '% / cpm' THEN 'CPM'
    WHEN source_medium LIKE '% / email' THEN 'Email'
    WHEN source_medium LIKE '% / cpc' THEN 'CPC'
    WHEN source_medium LIKE '% / cpa' THEN 'CPA'
    WHEN source_medium LIKE '% / referral' THEN 'Referral'
    WHEN source_medium LIKE '% / organic' THEN 'Органика'
    WHEN source_medium LIKE '% / teaser_cpc' THEN 'Teaser_cpc'
    WHEN source_medium LIKE '% / (not set)' THEN 'Not set'
    WHEN source_medium LIKE 'yandex_products / teaser_organic' THEN 'Yandex.Products'
    ELSE 'Остальное' END AS source
FROM (SELECT DISTINCT source_medium FROM traffic_daily WHERE source_medium IS NOT NULL)
