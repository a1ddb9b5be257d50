-- uses: consent_objects
WITH fields AS (
    SELECT event_seq,
           message ->> 'user_id' AS raw_user_id,
           [CASE WHEN json_type(flag) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN flag::DOUBLE <> 0
                 WHEN lower(trim(flag ->> '$', ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
                 WHEN lower(trim(flag ->> '$', ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
            END
            FOR flag IN json_extract(message, [
                'amazon_audiences', 'braze', 'google_ads_audiences', 'google_enhanced_audiences',
                'hightouch', 'meta_custom_audiences'])] AS flags,
           regexp_replace(message ->> 'ingestion_time', '(Z|[+-]\d\d:\d\d)$', '') AS written_time,
           message ->> 'device_platform' AS device_platform,
           message ->> 'url' AS url
    FROM consent_objects
)
SELECT event_seq, raw_user_id, trim(raw_user_id, ' ') AS user_id,
       flags[1] AS amazon_audiences, flags[2] AS braze, flags[3] AS google_ads_audiences,
       flags[4] AS google_enhanced_audiences, flags[5] AS hightouch,
       flags[6] AS meta_custom_audiences,
       CASE WHEN written_time SIMILAR TO '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?'
            THEN TRY_CAST(written_time AS TIMESTAMP) END AS ingestion_time,
       ingestion_time::DATE AS consent_date, device_platform, url
FROM fields
