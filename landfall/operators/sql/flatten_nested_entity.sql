-- One row per contact of each debtor in the newest export.
WITH debtors AS (
    SELECT DISTINCT * FROM debtor_snapshots
    WHERE landed_at = (SELECT max(landed_at) FROM debtor_snapshots)
),
listed AS (
    SELECT debtor_id, unnest(contacts) AS contact, generate_subscripts(contacts, 1) AS position
    FROM debtors
)
SELECT debtor_id, coalesce(position, 0)::INTEGER AS position, name,
    address.city AS city, address.postcode AS postcode,
    contact.kind AS contact_kind, contact.detail AS contact_detail
FROM debtors LEFT JOIN listed USING (debtor_id)
