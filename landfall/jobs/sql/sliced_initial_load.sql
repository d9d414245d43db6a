-- The postings per month of modification, with a running total.
SELECT date_trunc('month', modified_at)::DATE AS month,
    count(*) AS n_rows,
    (sum(count(*)) OVER (ORDER BY max(modified_at)))::BIGINT AS total_rows,
    max(modified_at) AS last_watermark
FROM ledger_postings
WHERE modified_at > TIMESTAMP '1970-01-01'
GROUP BY 1
