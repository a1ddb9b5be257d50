-- uses: genre_lists
SELECT asset_id, entitlement_id, genre_list FROM video_views LEFT JOIN genre_lists USING (asset_id)
