-- uses: email_hashes, latest_consent
WITH progress AS (
    SELECT max(CASE
        WHEN take_seconds_rule IS DISTINCT FROM 'all' THEN 1
        WHEN NOT starts_with(user_id, 'JNDE') THEN 2
        WHEN NOT EXISTS (FROM email_hashes h
                         WHERE h.user_id = f.user_id AND email_hash <> '') THEN 3
        WHEN NOT EXISTS (FROM latest_consent c WHERE c.user_id = f.user_id) THEN 4
        WHEN NOT EXISTS (FROM latest_consent c
                         WHERE c.user_id = f.user_id
                           AND (amazon_audiences OR braze OR google_ads_audiences
                                OR google_enhanced_audiences OR meta_custom_audiences)) THEN 5
        ELSE 6 END) AS reached
    FROM user_factsheet f
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT stage_no, stage, (SELECT count(*) FROM progress WHERE reached >= stage_no) AS users,
       (SELECT count(*) FROM progress WHERE reached = stage_no - 1) AS lost
FROM (VALUES (1, 'factsheet'), (2, 'rule_all'), (3, 'id_prefix'), (4, 'email_hash'),
             (5, 'consent_record'), (6, 'any_consent')) AS stages(stage_no, stage)
