-- uses: highlight_shows
WITH watched AS (
    SELECT media_id, gracenote_id, count(*) AS view_rows,
           coalesce(sum(total_duration_sec), 0)::BIGINT AS seconds
    FROM video_views
    WHERE base_date > DATE '2024-06-30'
    GROUP BY ALL
)
SELECT w.media_id, w.gracenote_id, count(*) AS factor, view_rows,
       view_rows * (count(*) - 1) AS extra_rows, seconds * (count(*) - 1) AS extra_seconds
FROM watched w
LEFT JOIN highlight_shows by_media ON by_media.media_id = w.media_id
LEFT JOIN highlight_shows by_guide ON by_guide.media_id = w.gracenote_id
GROUP BY w.media_id, w.gracenote_id, view_rows, seconds
HAVING count(*) > 1
