WITH RECURSIVE sightings AS (
    SELECT DISTINCT market, 'u:' || user_id AS account, 'd:' || device_id AS device
    FROM tracker_views
), links AS (
    SELECT market, account AS node, device AS neighbour FROM sightings
    UNION SELECT market, device, account FROM sightings
), reached(market, node, account) AS (
    SELECT market, account, account FROM sightings WHERE account IS NOT NULL
    UNION SELECT market, neighbour, account FROM reached JOIN links USING (market, node)
), nodes AS (
    SELECT market, if(node LIKE 'u%', 'user', 'device') AS node_type, node[3:] AS node_id,
           coalesce(min(account), node) AS cluster_id
    FROM (SELECT DISTINCT market, node FROM links WHERE node IS NOT NULL)
    LEFT JOIN reached USING (market, node)
    GROUP BY market, node
)
SELECT *, count(*) FILTER (node_type = 'user') OVER cluster AS cluster_users,
       count(*) FILTER (node_type = 'device') OVER cluster AS cluster_devices
FROM nodes
WINDOW cluster AS (PARTITION BY market, cluster_id)
