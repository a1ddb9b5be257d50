-- One row per profile row and destination that it allows.
-- uses: reachable_accounts
SELECT user_id, email_hash, destination
FROM reachable_accounts
UNPIVOT (flag FOR destination IN (amazon_audiences, google_ads_audiences, google_enhanced_audiences,
                                  meta_custom_audiences, braze))
WHERE flag
