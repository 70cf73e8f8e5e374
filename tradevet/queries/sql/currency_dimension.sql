SELECT row_number() OVER (ORDER BY code) AS currency_key, code AS currency_code,
    code AS currency_name,
    CASE WHEN code IN ('EUR', 'GBP', 'CHF') THEN 'Europe' WHEN code = 'USD' THEN 'North America'
        ELSE 'Asia' END AS region
FROM (
    SELECT DISTINCT unnest([base_currency, quote_currency, notional_currency]) AS code
    FROM (${trades})
)
WHERE code IS NOT NULL
