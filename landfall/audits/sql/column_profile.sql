-- Statistics of every column of the postings per month of arrival.
WITH cells AS (
    SELECT *, column_name IN ('company', 'voucher', 'posting_type', 'dimensions', 'memo') AS is_text
    FROM (SELECT date_trunc('month', landed_at)::DATE AS month, COLUMNS(*)::VARCHAR
          FROM ledger_postings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month))))
)
SELECT month, column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(DISTINCT value) AS n_distinct,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS n_blank,
    if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM cells
GROUP BY month, column_name, is_text
