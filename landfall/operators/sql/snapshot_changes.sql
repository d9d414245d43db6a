-- What each export of the debtors changed, compared with the one before.
WITH exports AS (
    SELECT landed_at, row_number() OVER (ORDER BY landed_at) AS number
    FROM (SELECT DISTINCT landed_at FROM debtor_snapshots)
),
debtors AS (
    SELECT DISTINCT * FROM debtor_snapshots JOIN exports USING (landed_at)
),
compared AS (
    SELECT coalesce(n.number, o.number + 1) AS number,
        coalesce(n.debtor_id, o.debtor_id) AS debtor_id,
        CASE WHEN o.number IS NULL THEN 'insert' WHEN n.number IS NULL THEN 'delete' ELSE 'update'
        END AS change_type,
        concat_ws(',',
            if(n.name IS DISTINCT FROM o.name, 'name', NULL),
            if(n.debtor_group IS DISTINCT FROM o.debtor_group, 'debtor_group', NULL),
            if(n.credit_limit IS DISTINCT FROM o.credit_limit, 'credit_limit', NULL),
            if(n.blocked IS DISTINCT FROM o.blocked, 'blocked', NULL),
            if(n.opened_on IS DISTINCT FROM o.opened_on, 'opened_on', NULL),
            if(n.address IS DISTINCT FROM o.address, 'address', NULL),
            if(n.contacts IS DISTINCT FROM o.contacts, 'contacts', NULL),
            if(n.seal IS DISTINCT FROM o.seal, 'seal', NULL)) AS differences
    FROM debtors n FULL JOIN debtors o ON n.debtor_id = o.debtor_id AND n.number = o.number + 1
)
SELECT landed_at, debtor_id, change_type,
    if(change_type = 'update', differences, NULL) AS changed_columns
FROM compared JOIN exports USING (number)
WHERE change_type <> 'update' OR differences <> ''
