-- uses: profile_consents, consent_messages
WITH last_words AS (
    SELECT *
    FROM consent_messages
    WHERE ingestion_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id
                               ORDER BY ingestion_time DESC, event_seq DESC) = 1
), refusals AS (
    SELECT *
    FROM last_words UNPIVOT (flag FOR destination IN (COLUMNS('_audiences|braze')))
    WHERE NOT flag
)
SELECT DISTINCT user_id, destination, ingestion_time AS refused_at, event_seq, url
FROM refusals JOIN profile_consents USING (user_id, destination)
