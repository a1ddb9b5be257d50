-- uses: organic_views
WITH RECURSIVE sightings AS (
    SELECT DISTINCT market, month_end, 'u:' || user_id AS account,
           'i:' || session_installation_id AS installation, coalesce(account, installation) AS node
    FROM organic_views
    WHERE visitor IS NOT NULL
), links AS (
    SELECT market, account AS node, installation AS neighbour FROM sightings
    UNION SELECT market, installation, account FROM sightings
), reached(market, node, account) AS (
    SELECT market, account, account FROM sightings WHERE account IS NOT NULL
    UNION SELECT market, neighbour, account FROM reached JOIN links USING (market, node)
), homes AS (
    SELECT market, node, min(account) AS home, count(DISTINCT account) AS members
    FROM reached
    GROUP BY ALL
)
SELECT market, month_end, count(DISTINCT node) AS users,
       count(DISTINCT coalesce(home, node)) AS households,
       count(DISTINCT home) FILTER (members > 1) AS multi_user_households
FROM sightings LEFT JOIN homes USING (market, node)
GROUP BY ALL
