-- uses: genre_lists, highlight_shows
SELECT v.* EXCLUDE (device_platform, loaded_at), genre_list,
       by_media.tvshow_title AS title_by_media, by_guide.tvshow_title AS title_by_gracenote
FROM video_views v
LEFT JOIN genre_lists g ON g.asset_id = v.asset_id
LEFT JOIN highlight_shows by_media ON by_media.media_id = v.media_id
LEFT JOIN highlight_shows by_guide ON by_guide.media_id = v.gracenote_id
WHERE base_date > DATE '2024-06-30'
