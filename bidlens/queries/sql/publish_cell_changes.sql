-- The proposed cells whose values differ from their recommendation.
-- uses: final_recommendations
SELECT nvp_bid_nr, svc_grp_nr, rcm_ncv_qy, ncv_min_qy, ncv_max_qy,
       response_id, incentive_freight, target_low, target_high
FROM incentive_cells
JOIN final_recommendations USING (nvp_bid_nr, svc_grp_nr)
WHERE switched_on AND ncv_dtr_dat_typ_cd = 'P'
  AND [rcm_ncv_qy, ncv_min_qy, ncv_max_qy] IS DISTINCT FROM [incentive_freight, target_low, target_high]
