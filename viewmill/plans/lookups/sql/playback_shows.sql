WITH shows AS (
    SELECT coalesce(media_id, gracenote_id) AS id,
           min(nullif(trim(lower(tvshow_title), ' '), '')) AS title
    FROM assets
    GROUP BY ALL
)
SELECT entitlement_id, media_id, gracenote_id,
       coalesce((SELECT title FROM shows WHERE id = media_id),
                (SELECT title FROM shows WHERE id = gracenote_id)) AS show_title
FROM video_views
