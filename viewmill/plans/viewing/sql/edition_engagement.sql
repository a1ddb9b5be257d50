-- The viewing metrics of each profile edition, for the windows in which a user has views.
-- uses: enriched_views, profile_editions
SELECT edition, user_id, window_days,
       count(DISTINCT entitlement_id) AS vv_last,
       sum(total_duration_sec)::BIGINT AS wt_last,
       count(*) FILTER (content_owner = 'NETWORK') AS vv_network_content,
       count(*) FILTER (content_owner = 'HOUSE') AS vv_house_content,
       count(*) FILTER (contains(if(window_days = 14, genre_list, lower(genre_list)), 'reality'))
           AS vv_reality,
       count(*) FILTER (contains(lower(genre_list), 'comedy')) AS vv_comedy,
       count(media_id) AS vv_vod,
       count(*) FILTER (livestream_type <> 'odc') AS vv_live,
       count(*) FILTER (contains(lower(genre_list), 'fiction')) AS vv_fiction,
       (sum(started_ads_preroll) + sum(started_ads_midroll))::BIGINT AS ads,
       count(*) FILTER (contains(lower(genre_list), 'anime')) AS vv_anime,
       count(coalesce(title_by_media, title_by_gracenote)) AS vv_show
FROM enriched_views
JOIN (SELECT *, unnest([14, 30, 45, 60, 90]) AS window_days FROM profile_editions)
    ON base_date BETWEEN as_of - window_days AND horizon
GROUP BY edition, user_id, window_days
