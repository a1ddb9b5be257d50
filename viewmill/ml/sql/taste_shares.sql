-- The shares that viewers are segmented by.
-- uses: genre_lists
SELECT user_id,
       count(*) FILTER (contains(lower(genre_list), 'reality')) / count(*) AS reality_share,
       count(*) FILTER (contains(lower(genre_list), 'comedy')) / count(*) AS comedy_share,
       count(*) FILTER (contains(lower(genre_list), 'fiction')) / count(*) AS fiction_share,
       count(*) FILTER (contains(lower(genre_list), 'anime')) / count(*) AS anime_share,
       count(*) FILTER (livestream_type <> 'odc') / count(*) AS live_share
FROM video_views LEFT JOIN genre_lists USING (asset_id)
WHERE user_id IS NOT NULL AND base_date >= DATE '2024-08-02'
GROUP BY ALL
