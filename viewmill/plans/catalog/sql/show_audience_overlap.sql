-- uses: show_views
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY show_title) AS viewers
    FROM (SELECT DISTINCT show_title, user_id FROM show_views WHERE base_date >= DATE '2024-08-02')
), shared AS (
    SELECT a.show_title, b.show_title AS other_title, count(*) AS shared_viewers,
           count(*) / (max(a.viewers) + max(b.viewers) - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.show_title <> b.show_title
    GROUP BY ALL
)
SELECT show_title,
       row_number() OVER (PARTITION BY show_title
                          ORDER BY shared_viewers DESC, other_title)::INTEGER AS overlap_rank,
       other_title, shared_viewers, jaccard
FROM shared
QUALIFY overlap_rank <= 10
