SELECT coalesce(media_id, gracenote_id) AS media_id, tvshow_title
FROM assets
WHERE list_bool_or([
    lower(tvshow_title) LIKE '%' || pattern || '%'
    -- The highlighted shows.
    FOR pattern IN [
        'velmora''s finest', 'quillhaven', 'zimtrakete', 'wolkenkegeln', 'the tin heron',
        'brix & odo', 'moosball', 'laternenduell', 'echo attic kids', 'echo attic live',
        'das 7% orakel', 'große nebelgala', 'the ninth rung', 'weiße murmel', 'flöten im föhn']
])
