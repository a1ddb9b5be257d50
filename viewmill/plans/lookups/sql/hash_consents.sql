-- uses: email_hashes, latest_consent
SELECT user_id, email_hash, amazon_audiences, consent_date
FROM email_hashes JOIN latest_consent USING (user_id)
