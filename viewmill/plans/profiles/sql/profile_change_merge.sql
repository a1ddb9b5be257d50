-- uses: addressable_accounts, consent_messages, edition_metric_cells, profile_editions
WITH consent AS (
    SELECT edition, user_id, amazon_audiences, google_ads_audiences, google_enhanced_audiences,
           meta_custom_audiences, braze
    FROM consent_messages JOIN profile_editions ON consent_date <= horizon
    WHERE consent_date > DATE '2024-06-30' AND NOT contains(coalesce(url, ''), 'ssogate')
    QUALIFY row_number() OVER (PARTITION BY edition, user_id
                               ORDER BY ingestion_time DESC, event_seq DESC) = 1
), cells AS (
    SELECT * FROM edition_metric_cells
    UNION ALL
    SELECT edition, user_id, flag_name, flag::BIGINT
    FROM consent UNPIVOT (flag FOR flag_name IN (COLUMNS(* EXCLUDE (edition, user_id))))
    UNION ALL
    SELECT edition, user_id, 'active_days_last_14d', count(DISTINCT base_date)
    FROM screen_views JOIN profile_editions ON base_date BETWEEN as_of - 14 AND horizon
    WHERE market = 'DE'
    GROUP BY edition, user_id
    UNION ALL
    SELECT edition, distinct_id, 'new_user_last_14d', 1
    FROM account_created JOIN profile_editions ON created_at::DATE BETWEEN as_of - 14 AND horizon
), differences AS (
    SELECT user_id, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT user_id, column_name
          FROM cells
          GROUP BY ALL
          HAVING max(value) FILTER (edition = 'last_week')
                 IS DISTINCT FROM max(value) FILTER (edition = 'this_week'))
    GROUP BY ALL
), users AS (
    SELECT user_id, bool_or(edition = 'last_week') AS was_stored
    FROM consent
    WHERE edition <> 'current'
    GROUP BY ALL
)
SELECT user_id, email_hash, total_video_views, total_watchtime_sec,
       if(was_stored, 'update', 'insert') AS change_type,
       if(was_stored, names, NULL) AS changed_columns
FROM addressable_accounts JOIN users USING (user_id) LEFT JOIN differences USING (user_id)
WHERE NOT was_stored OR names IS NOT NULL
