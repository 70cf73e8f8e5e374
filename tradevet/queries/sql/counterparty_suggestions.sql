WITH unlisted AS (
    SELECT counterparty_id, count(*) AS trades
    FROM (${checked_trades}) WHERE v3 AND counterparty_id IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT counterparty_id, candidate,
        translate(COLUMNS(['a', 'b']), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM (SELECT counterparty_id, counterparty_id AS a FROM unlisted)
    JOIN (SELECT counterparty_id AS candidate, counterparty_id AS b FROM counterparty_limits)
        ON abs(length(a) - length(b)) <= 1
), nearest AS (
    -- Within one edit, the two agree before some place and after it. levenshtein() counts bytes.
    SELECT counterparty_id, candidate, (a <> b)::INTEGER AS edits
    FROM pairs
    WHERE list_bool_or(list_transform(range(length(a) + 1), lambda place:
        left(a, place) = left(b, place)
        AND substr(a, place + if(length(a) >= length(b), 2, 1))
            = substr(b, place + if(length(b) >= length(a), 2, 1))))
    QUALIFY edits = min(edits) OVER (PARTITION BY counterparty_id)
)
SELECT counterparty_id, trades, min(candidate) AS suggested_id, min(edits) AS distance,
    count(candidate) AS candidates
FROM unlisted LEFT JOIN nearest USING (counterparty_id) GROUP BY ALL
