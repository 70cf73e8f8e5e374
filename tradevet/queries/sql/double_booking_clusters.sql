WITH RECURSIVE reported AS (
    SELECT trade_id, min(trade_id) OVER (PARTITION BY trade_repository_ref) AS other
    FROM (${trades})
    WHERE trade_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
        AND regexp_full_match(trade_repository_ref, 'TR-\d+')
), pairs AS (
    FROM reported WHERE trade_id <> other
    UNION SELECT trade_id, previous_trade_id FROM (${suspected_double_bookings})
), links AS (
    FROM pairs UNION SELECT other, trade_id FROM pairs
), reachable (trade_id, other) AS (
    FROM links
    UNION
    SELECT reachable.trade_id, links.other FROM reachable JOIN links
        ON links.trade_id = reachable.other
)
SELECT trade_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
