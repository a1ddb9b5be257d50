-- uses: consent_messages
SELECT consent_date, TRY_CAST(message ->> '$.context.banner' AS INTEGER) AS banner,
       count(*) AS messages, count(*) FILTER (amazon_audiences) AS granted
FROM consent_messages JOIN consent_objects USING (event_seq)
GROUP BY ALL
