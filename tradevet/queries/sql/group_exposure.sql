WITH RECURSIVE above (entity_id, owner_id) AS (
    SELECT entity_id, coalesce(parent_id, entity_id) FROM counterparty_parents
    UNION
    SELECT above.entity_id, next.parent_id
    FROM above JOIN counterparty_parents AS next ON next.entity_id = owner_id
    WHERE next.parent_id IS NOT NULL
), tops AS (
    -- An owner ends the walk if it has no row or is among its own owners.
    SELECT entity_id AS counterparty_id, min(owner_id) AS top_id
    FROM above
    WHERE owner_id NOT IN (SELECT entity_id FROM counterparty_parents)
        OR owner_id IN (SELECT entity_id FROM above WHERE entity_id = owner_id)
    GROUP BY entity_id
), members AS (
    SELECT counterparty_id, coalesce(top_id, counterparty_id) AS group_id,
        coalesce(total_exposure_eur, 0) AS own_exposure, listed.credit_limit_eur
    FROM counterparty_limits AS listed
    LEFT JOIN tops USING (counterparty_id)
    LEFT JOIN (${counterparty_exposure}) USING (counterparty_id)
)
SELECT counterparty_id, group_id, own_exposure, count(*) OVER family AS group_members,
    sum(own_exposure) OVER family AS group_exposure,
    sum(credit_limit_eur) OVER family AS group_limit,
    coalesce(group_exposure > group_limit, false) AS group_breach
FROM members WINDOW family AS (PARTITION BY group_id)
