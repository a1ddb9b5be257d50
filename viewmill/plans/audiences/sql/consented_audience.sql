-- uses: heavy_viewers, recent_consent, user_profiles_refresh
SELECT DISTINCT
       * EXCLUDE (amazon_audiences, google_ads_audiences, google_enhanced_audiences,
                  meta_custom_audiences, braze),
       [amazon_audiences, google_ads_audiences, google_enhanced_audiences, meta_custom_audiences,
        braze] AS profile_flags
FROM heavy_viewers JOIN recent_consent USING (user_id) JOIN user_profiles_refresh USING (user_id)
WHERE amazon_audiences
