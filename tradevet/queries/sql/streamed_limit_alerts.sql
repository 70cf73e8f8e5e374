WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ${preference}, received_at) AS place
    FROM (${bookings})
), standing AS (
    -- A booking counts from its arrival until the first arrival of a preferred one.
    SELECT counterparty_id, coalesce(amount, 0) AS amount, received_at AS counts_from,
        min(received_at) OVER (
            PARTITION BY trade_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS counts_until
    FROM ranked
    QUALIFY coalesce(counts_from < counts_until, true)
        AND status = 'ACTIVE' AND instrument_type IN ${permitted}
), records AS (
    SELECT counterparty_id, coalesce(received_at, '-infinity') AS instant,
        if(is_revoked, NULL, credit_limit_eur) AS credit_limit_eur,
        row_number() OVER (ORDER BY approved_date NULLS FIRST, update_id NULLS FIRST) AS strength
    FROM (FROM counterparty_limits UNION ALL BY NAME FROM limit_updates)
), events AS (
    SELECT counterparty_id, counts_from AS instant, amount, NULL::BIGINT AS strength FROM standing
    UNION ALL SELECT counterparty_id, counts_until, -amount, NULL FROM standing
    UNION ALL SELECT counterparty_id, instant, 0, strength FROM records
), states AS (
    SELECT counterparty_id, instant, sum(sum(amount)) OVER so_far AS total_exposure_eur,
        max(max(strength)) OVER so_far AS strength
    FROM events WHERE instant IS NOT NULL
    GROUP BY counterparty_id, instant
    WINDOW so_far AS (PARTITION BY counterparty_id ORDER BY instant)
), judged AS (
    SELECT states.*, credit_limit_eur,
        coalesce(credit_limit_eur >= 0 AND total_exposure_eur > credit_limit_eur, false)
            AS in_breach
    FROM states LEFT JOIN records USING (strength)
)
SELECT counterparty_id, instant AS alert_at, if(in_breach, 'BREACH', 'CLEARED') AS alert,
    total_exposure_eur, credit_limit_eur
FROM judged
QUALIFY in_breach <> lag(in_breach, 1, false) OVER (PARTITION BY counterparty_id ORDER BY instant)
