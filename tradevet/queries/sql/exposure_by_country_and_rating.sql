SELECT (grouping(country) + grouping(credit_rating))::INTEGER AS rollup_level, country,
    credit_rating,
    count(*) AS counterparties, count(*) FILTER (breach_amount_eur > 0) AS breaches,
    sum(exposure) AS total_exposure_eur,
    if(sum(exposure) > 0, max(exposure) / sum(exposure), NULL)::DOUBLE AS largest_share
FROM (
    SELECT counterparty_id, total_exposure_eur AS exposure, breach_amount_eur
    FROM (${counterparty_exposure})
) LEFT JOIN counterparty_limits USING (counterparty_id)
GROUP BY ROLLUP (country, credit_rating) HAVING count(*) > 0
