-- The lines whose debtor the first export lacks, and whether any export has it.
SELECT rec_id, rec_version, debtor_id,
    debtor_id IN (SELECT debtor_id FROM debtor_snapshots) AS released
FROM journal_lines
WHERE debtor_id IS NOT NULL AND debtor_id NOT IN (
    SELECT debtor_id FROM debtor_snapshots
    WHERE landed_at = (SELECT min(landed_at) FROM debtor_snapshots))
