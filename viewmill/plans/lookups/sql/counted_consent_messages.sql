-- uses: consent_messages
SELECT event_seq, user_id, consent_date, url
FROM consent_messages
WHERE consent_date > DATE '2024-06-30' AND NOT contains(coalesce(url, ''), 'ssogate')
