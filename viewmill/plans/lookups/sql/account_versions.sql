-- uses: account_objects
SELECT trim(record ->> 'accountId', ' ') AS user_id,
       TRY_CAST(record ->> 'updatedAt' AS TIMESTAMP) AS updated_at,
       record ->> '$.accountData.emailHash' AS email_hash,
       record ->> '$.accountData.country' AS country, record ->> '$.accountData.plan' AS plan
FROM account_objects
