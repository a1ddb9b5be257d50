-- uses: account_objects
SELECT DISTINCT trim(record ->> 'accountId', ' ') AS user_id,
                record ->> '$.accountData.emailHash' AS email_hash
FROM account_objects
WHERE email_hash IS NOT NULL
