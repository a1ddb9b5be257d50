-- uses: consent_answers
WITH changes AS (
    SELECT *, [amazon_audiences, braze, google_ads_audiences, google_enhanced_audiences, hightouch,
               meta_custom_audiences] AS flags
    FROM consent_answers
    QUALIFY flags IS DISTINCT FROM lag(flags) OVER (PARTITION BY user_id ORDER BY ingestion_time)
)
SELECT user_id, (row_number() OVER in_time)::INTEGER AS version_no, ingestion_time AS valid_from,
       lead(ingestion_time) OVER in_time AS valid_to, amazon_audiences, braze, google_ads_audiences,
       google_enhanced_audiences, hightouch, meta_custom_audiences
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY ingestion_time)
