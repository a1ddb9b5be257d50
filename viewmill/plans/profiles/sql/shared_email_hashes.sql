-- uses: email_hashes, latest_consent
SELECT email_hash, count(*) AS users, min(user_id) AS first_user_id,
       count(*) FILTER (amazon_audiences) AS granted_users,
       count(*) FILTER (NOT amazon_audiences) AS refused_users,
       granted_users > 0 AND refused_users > 0 AS is_disputed
FROM email_hashes LEFT JOIN latest_consent USING (user_id)
WHERE user_id <> '' AND email_hash <> ''
GROUP BY email_hash
HAVING count(*) >= 2
