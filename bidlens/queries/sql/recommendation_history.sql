-- One version per change of a group's recommendation.
-- uses: usable_answers
WITH changes AS (
    SELECT * FROM usable_answers
    QUALIFY [incentive_freight, target_low, target_high] IS DISTINCT FROM
        lag([incentive_freight, target_low, target_high])
            OVER (PARTITION BY nvp_bid_nr, svc_grp_nr ORDER BY scored_at, response_id)
)
SELECT nvp_bid_nr, svc_grp_nr, (row_number() OVER timeline)::INTEGER AS version,
       incentive_freight, target_low, target_high,
       scored_at AS valid_from, lead(scored_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY nvp_bid_nr, svc_grp_nr ORDER BY scored_at, response_id)
