SELECT lower(genre_name) AS genre, count(*) AS entries, count(DISTINCT genre_name) AS spellings
FROM asset_genres
GROUP BY ALL
