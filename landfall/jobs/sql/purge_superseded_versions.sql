-- The postings that no higher version had replaced before March.
SELECT rec_id, rec_version, amount, is_deleted, landed_at
FROM ledger_postings p
WHERE NOT EXISTS (
    FROM ledger_postings h
    WHERE h.rec_id = p.rec_id AND h.rec_version > p.rec_version AND h.landed_at < '2024-03-01')
