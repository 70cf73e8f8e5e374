WITH cells AS (
    SELECT *, trim(value, ${white_space}) AS bare, count(*) OVER (PARTITION BY name, value) AS uses
    FROM raw_transactions UNPIVOT (value FOR name IN (${trade_columns}))
)
SELECT column_name, (SELECT count(*) FROM raw_transactions) AS row_count,
    (SELECT count(*) FROM raw_transactions) - count(value) AS null_count,
    count(*) FILTER (bare = '') AS blank_count,
    count(*) FILTER (bare <> '' AND bare <> value) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value, coalesce(max(uses), 0) AS top_count
FROM (SELECT unnest(regexp_extract_all('${trade_columns}', '\w+')) AS column_name)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
