-- The accounts with at least a thousandth of the shipper rows.
SELECT shr_ac_nr, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM shippers
WHERE shr_ac_nr IS NOT NULL
GROUP BY shr_ac_nr
QUALIFY 1000 * row_estimate >= total_rows
