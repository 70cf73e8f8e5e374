-- Every booking standardised, with its amount and flag, beside its raw and its stripped text.
WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (received_at)), ${white_space}), received_at, source AS raw
    FROM raw_transactions AS source
), texts AS (
    SELECT nullif(COLUMNS(* EXCLUDE (received_at, raw)), 'nan'), received_at, raw, trimmed AS bare
    FROM trimmed
)
SELECT * EXCLUDE (trade_date, value_date, maturity_date, booking_timestamp),
    CASE WHEN regexp_full_match(COLUMNS('_date'), '\d{4}-\d\d-\d\d') AND COLUMNS('_date') > '0001'
        THEN try_cast(COLUMNS('_date') AS DATE) END,
    CASE WHEN booking_timestamp > '0001' AND regexp_full_match(
            booking_timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(booking_timestamp AS TIMESTAMP) END AS booking_timestamp,
    regexp_full_match(notional_amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
    CASE WHEN is_number THEN try_cast(notional_amount AS DECIMAL(20, 2)) END AS amount,
    coalesce(is_number AND try_cast(notional_amount AS DOUBLE) <= 0, false) AS is_non_positive,
    CASE lower(clearing_eligible) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
FROM texts
