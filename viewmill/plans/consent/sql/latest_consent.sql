-- uses: consent_messages
SELECT user_id, amazon_audiences, braze, google_ads_audiences, google_enhanced_audiences, hightouch,
       meta_custom_audiences, consent_date, device_platform, device_platform AS device_type
FROM consent_messages
WHERE consent_date > DATE '2024-06-30' AND NOT contains(coalesce(url, ''), 'ssogate')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingestion_time DESC, event_seq DESC) = 1
