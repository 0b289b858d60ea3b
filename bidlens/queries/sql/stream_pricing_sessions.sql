-- Each bid's answers in sessions, ended by a pause of more than 30 minutes.
WITH paused AS (
    SELECT *, scored_at > lag(scored_at) OVER (PARTITION BY nvp_bid_nr ORDER BY scored_at) + INTERVAL 30 MINUTE
               AS after_pause
    FROM (SELECT DISTINCT * FROM model_responses)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY nvp_bid_nr ORDER BY scored_at) AS session_nr
    FROM paused
)
SELECT nvp_bid_nr, min(scored_at) AS started_at, max(scored_at) AS ended_at, count(*) AS answers,
       max(incentive_freight) AS max_incentive
FROM numbered
GROUP BY nvp_bid_nr, session_nr
