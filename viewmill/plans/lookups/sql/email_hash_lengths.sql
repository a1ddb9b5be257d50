-- uses: account_versions
SELECT length(email_hash)::INTEGER AS hash_length, count(*) AS versions
FROM account_versions
GROUP BY ALL
