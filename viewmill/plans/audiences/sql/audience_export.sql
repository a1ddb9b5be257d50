-- uses: profile_consents
SELECT destination, email_hash, count(DISTINCT user_id) AS consenting_users
FROM profile_consents
GROUP BY ALL
