-- Each group's last usable answer, rounded as written in decimal.
-- uses: usable_answers
SELECT nvp_bid_nr, svc_grp_nr, response_id,
       round(a.incentive_freight::VARCHAR::DECIMAL(38, 24), 3)::DOUBLE AS incentive_freight,
       round(a.target_low::VARCHAR::DECIMAL(38, 24), 3)::DOUBLE AS target_low,
       round(a.target_high::VARCHAR::DECIMAL(38, 24), 3)::DOUBLE AS target_high,
       count(DISTINCT (a.incentive_freight, a.target_low, a.target_high))
           OVER (PARTITION BY nvp_bid_nr, svc_grp_nr) AS distinct_answers,
       nvp_bid_nr LIKE '%1' AS switched_on
FROM usable_answers AS a
QUALIFY row_number() OVER (PARTITION BY nvp_bid_nr, svc_grp_nr ORDER BY scored_at DESC, response_id DESC) = 1
