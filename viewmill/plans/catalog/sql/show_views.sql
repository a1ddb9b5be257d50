-- The viewing records of signed-in users that belong to a show.
WITH shows AS (
    SELECT coalesce(media_id, gracenote_id) AS id, min(trim(lower(tvshow_title), ' ')) AS title
    FROM assets
    WHERE trim(tvshow_title, ' ') <> ''
    GROUP BY ALL
)
SELECT v.*, coalesce(by_media.title, by_guide.title) AS show_title
FROM video_views v
LEFT JOIN shows by_media ON by_media.id = v.media_id
LEFT JOIN shows by_guide ON by_guide.id = v.gracenote_id
WHERE show_title IS NOT NULL AND user_id IS NOT NULL
