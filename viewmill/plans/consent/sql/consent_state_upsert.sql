-- uses: consent_messages
SELECT user_id, amazon_audiences, braze, google_ads_audiences, google_enhanced_audiences, hightouch,
       meta_custom_audiences, ingestion_time, event_seq,
       count(*) OVER (PARTITION BY user_id) AS messages
FROM consent_messages
WHERE user_id IS NOT NULL AND ingestion_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingestion_time DESC, event_seq DESC) = 1
