SELECT * FROM asset_genres WHERE regexp_matches(lower(genre_name), 'reality|comedy|fiction|anime')
