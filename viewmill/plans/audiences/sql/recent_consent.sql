-- uses: consent_messages
SELECT raw_user_id AS user_id, amazon_audiences AS recent_amazon_audiences,
       google_enhanced_audiences AS recent_google_enhanced_audiences,
       meta_custom_audiences AS recent_meta_custom_audiences,
       google_ads_audiences AS recent_google_ads_audiences,
       device_platform AS recent_device_platform
FROM consent_messages
WHERE consent_date > DATE '2024-10-24' AND device_platform = 'ott'
