-- uses: addressable_accounts, latest_consent
SELECT a.*, amazon_audiences, google_ads_audiences, google_enhanced_audiences,
       meta_custom_audiences, braze
FROM addressable_accounts a JOIN latest_consent c ON c.user_id = a.user_id
