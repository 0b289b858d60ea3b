-- What the write-back does with each answer.
-- uses: usable_answers, final_recommendations
SELECT DISTINCT response_id, nvp_bid_nr, svc_grp_nr,
       CASE WHEN nvp_bid_nr NOT LIKE '%1' THEN 'outside_rollout'
            WHEN product_mode = 'ACY' THEN 'surcharge_answer'
            WHEN svc_grp_nr IS NULL OR incentive_freight + target_low + target_high IS NULL THEN 'incomplete'
            WHEN response_id NOT IN (SELECT response_id FROM usable_answers) THEN 'surcharge_group'
            WHEN response_id NOT IN (SELECT response_id FROM final_recommendations) THEN 'superseded'
            WHEN has_cell THEN 'published'
            ELSE 'no_proposed_cell' END AS disposition
FROM model_responses
LEFT JOIN (
    SELECT nvp_bid_nr, svc_grp_nr, bool_or(ncv_dtr_dat_typ_cd = 'P') AS has_cell
    FROM incentive_cells GROUP BY ALL
) USING (nvp_bid_nr, svc_grp_nr)
