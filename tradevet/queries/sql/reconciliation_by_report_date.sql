WITH books AS (
    SELECT report_date, counterparty_id, status, instrument_type, amount
    FROM (${bookings})
    JOIN (SELECT DISTINCT report_date FROM position_summary)
        ON booking_timestamp::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, trade_id ORDER BY ${preference}) = 1
), ours AS (
    SELECT report_date, counterparty_id, sum(amount) AS exposure, count(*) AS trades
    FROM books WHERE status = 'ACTIVE' AND instrument_type IN ${permitted} GROUP BY ALL
), theirs AS (
    SELECT report_date, counterparty_id, sum(net_notional_eur) AS exposure,
        sum(active_trade_count)::BIGINT AS trades
    FROM position_summary WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(ours.report_date, theirs.report_date) AS report_date,
    coalesce(ours.counterparty_id, theirs.counterparty_id) AS counterparty_id,
    coalesce(ours.exposure, 0) AS trade_exposure, coalesce(theirs.exposure, 0) AS position_exposure,
    coalesce(ours.trades, 0) AS trade_count, coalesce(theirs.trades, 0) AS position_count,
    abs(trade_exposure - position_exposure) * 10000 > abs(position_exposure) AS exposure_break,
    trade_count <> position_count AS count_break
FROM ours FULL JOIN theirs ON ours.report_date = theirs.report_date
    AND ours.counterparty_id IS NOT DISTINCT FROM theirs.counterparty_id
