-- uses: consent_messages
SELECT device_platform, count(*) AS messages FROM consent_messages GROUP BY ALL
