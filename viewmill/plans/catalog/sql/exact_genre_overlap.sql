-- The figures that the genre overlap report estimates.
WITH audiences AS (
    SELECT trim(lower(genre_name), ' ') AS genre, list(DISTINCT user_id) AS users
    FROM video_views JOIN asset_genres USING (asset_id)
    WHERE base_date >= DATE '2024-10-01' AND user_id IS NOT NULL AND genre <> ''
    GROUP BY ALL
)
SELECT a.genre AS genre_a, b.genre AS genre_b,
       len(list_distinct(a.users || b.users)) AS either_users,
       len(a.users) + len(b.users) - either_users AS both_users
FROM audiences a JOIN audiences b ON a.genre < b.genre
