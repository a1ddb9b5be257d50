-- uses: heavy_viewers, consent_messages
SELECT h.user_id, duration, count(*) AS messages
FROM heavy_viewers h JOIN consent_messages ON raw_user_id = h.user_id
GROUP BY ALL
