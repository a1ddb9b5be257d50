-- uses: placed_views
WITH numbered AS (
    SELECT market, screen_name,
           dense_rank() OVER (ORDER BY market, session_installation_id, session_instance_id) AS id,
           row_number() OVER in_session AS place,
           first_value(is_arbitrage_traffic) OVER in_session AS is_bought,
           last_day(first_value(ingestion_ntz) OVER in_session) AS month_end,
           (epoch_us(ingestion_ntz) - epoch_us(first_value(ingestion_ntz) OVER in_session))
               / 1e6 AS seconds
    FROM placed_views
    WINDOW in_session AS (PARTITION BY market, session_installation_id, session_instance_id
                          ORDER BY ingestion_ntz, event_seq)
), home AS (
    SELECT id, 1 AS step_no, min(place) AS reached, min(seconds) AS took
    FROM numbered WHERE screen_name = 'For You' GROUP BY id
), detail AS (
    SELECT id, 2 AS step_no, min(place) AS reached, min(seconds) AS took
    FROM numbered JOIN home USING (id)
    WHERE screen_name = 'Series Detail' AND place > home.reached GROUP BY id
), player AS (
    SELECT id, 3 AS step_no, min(place) AS reached, min(seconds) AS took
    FROM numbered JOIN detail USING (id)
    WHERE screen_name = 'Player' AND place > detail.reached GROUP BY id
), totals AS (
    SELECT market, is_bought, month_end, step_no, count(*) AS size, count(reached) AS sessions,
           median(took) AS median_seconds
    FROM (SELECT *, unnest([1, 2, 3]) AS step_no FROM numbered WHERE place = 1)
    LEFT JOIN (FROM home UNION ALL FROM detail UNION ALL FROM player) USING (id, step_no)
    GROUP BY ALL
)
SELECT market, is_bought AS is_arbitrage_traffic, month_end, step_no,
       ['For You', 'Series Detail', 'Player'][step_no] AS screen_name, sessions,
       sessions / nullif(lag(sessions, 1, size) OVER (PARTITION BY market, is_bought, month_end
                                                      ORDER BY step_no), 0) AS conversion,
       median_seconds
FROM totals
