-- Win rates in and out of the rollout, per category and overall.
-- uses: labelled_bids
WITH counts AS (
    SELECT label AS category,
           count(*) FILTER (is_on) AS bids_on, count(*) FILTER (is_on AND is_won) AS won_on,
           count(*) FILTER (NOT is_on) AS bids_off, count(*) FILTER (NOT is_on AND is_won) AS won_off,
           avg(is_won::INTEGER) AS pooled
    FROM (
        SELECT unnest([category, 'All']) AS label, nvp_bid_nr LIKE '%1' AS is_on, nvp_bid_sts_cd <> 'R' AS is_won
        FROM labelled_bids
        WHERE nvp_bid_sts_cd IN ('A', 'C', 'O', 'R')
    )
    GROUP BY label
)
SELECT * EXCLUDE (pooled),
       won_on / nullif(bids_on, 0) - won_off / nullif(bids_off, 0) AS lift,
       lift / nullif(sqrt(pooled * (1 - pooled) * (1 / nullif(bids_on, 0) + 1 / nullif(bids_off, 0))), 0)
           AS z_score
FROM counts
