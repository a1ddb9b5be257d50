WITH known AS (SELECT coalesce(media_id, gracenote_id) AS id FROM assets),
watched AS (
    SELECT asset_id, media_id, gracenote_id, count(*) AS view_rows,
           sum(total_duration_sec)::BIGINT AS watch_seconds
    FROM video_views
    GROUP BY ALL
), checked AS (
    SELECT asset_id, media_id, gracenote_id,
           (media_id IN (FROM known) OR gracenote_id IN (FROM known)) IS TRUE AS in_catalog,
           EXISTS (FROM asset_genres g WHERE g.asset_id = w.asset_id AND genre_name IS NOT NULL)
               AS has_genre,
           view_rows, watch_seconds
    FROM watched w
)
SELECT * FROM checked WHERE NOT in_catalog OR NOT has_genre
