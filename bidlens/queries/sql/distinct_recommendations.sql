-- The different values that each group was given.
-- uses: usable_answers
SELECT nvp_bid_nr, svc_grp_nr, incentive_freight, target_low, target_high, max(scored_at) AS last_scored_at
FROM usable_answers
GROUP BY ALL
