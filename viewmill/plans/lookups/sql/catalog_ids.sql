SELECT coalesce(media_id, gracenote_id) AS catalog_id, count(*) AS entries FROM assets GROUP BY ALL
