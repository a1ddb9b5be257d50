SELECT asset_id, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genre_list
FROM asset_genres
GROUP BY ALL
