-- uses: genre_lists, highlight_shows
WITH periods AS (
    SELECT DATE '2024-10-31' - 7 * week::INTEGER AS as_of,
           unnest([14, 30, 45, 60, 90]) AS window_days
    FROM range(5) AS weeks(week)
), views AS (
    SELECT *, lower(genre_list) AS genres,
           media_id IN (SELECT media_id FROM highlight_shows)
           OR gracenote_id IN (SELECT media_id FROM highlight_shows) AS is_highlight
    FROM video_views LEFT JOIN genre_lists USING (asset_id)
    WHERE user_id IS NOT NULL
)
SELECT as_of, window_days, user_id,
       count(DISTINCT entitlement_id) AS vv_last,
       sum(total_duration_sec)::BIGINT AS wt_last,
       count(*) FILTER (content_owner = 'NETWORK') AS vv_network_content,
       count(*) FILTER (content_owner = 'HOUSE') AS vv_house_content,
       count(*) FILTER (contains(genres, 'reality')) AS vv_reality,
       count(*) FILTER (contains(genres, 'comedy')) AS vv_comedy,
       count(media_id) AS vv_vod,
       count(*) FILTER (livestream_type <> 'odc') AS vv_live,
       count(*) FILTER (contains(genres, 'fiction')) AS vv_fiction,
       (sum(started_ads_preroll) + sum(started_ads_midroll))::BIGINT AS ads,
       count(*) FILTER (contains(genres, 'anime')) AS vv_anime,
       count(*) FILTER (is_highlight) AS vv_show
FROM views JOIN periods ON base_date BETWEEN as_of - window_days AND as_of
GROUP BY as_of, window_days, user_id
