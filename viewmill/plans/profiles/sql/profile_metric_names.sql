-- The names of the profile table's viewing columns.
SELECT column_name
FROM (SELECT metric || '_' || unnest([14, 30, 45, 60, 90]) || 'd' AS column_name
      FROM (SELECT unnest(['vv_last', 'wt_last', 'vv_network_content', 'vv_house_content',
                           'vv_reality', 'vv_comedy', 'vv_vod', 'vv_live', 'vv_fiction', 'ads',
                           'vv_anime', 'vv_show']) AS metric))
WHERE column_name <> 'vv_anime_14d'
