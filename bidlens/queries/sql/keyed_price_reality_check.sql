-- Keyed competitor prices tested against the estimate.
-- uses: collapse_target_prices
SELECT nvp_bid_nr, svc_grp_nr,
       1 - cpe_svc_rpp_a / own_prj_grs_rpp_a AS keyed_incentive,
       1 - cpe_etm_rpp_a / own_prj_grs_rpp_a AS estimated_incentive,
       abs(keyed_incentive - estimated_incentive) <= 0.2 + 1e-9 AS is_plausible,
       if(is_plausible, cpe_svc_rpp_a, cpe_etm_rpp_a) AS checked_price
FROM service_groups
JOIN collapse_target_prices USING (nvp_bid_nr, svc_grp_nr)
WHERE cpe_svc_rpp_a > 0 AND own_prj_grs_rpp_a > 0 AND cpe_etm_rpp_a > 0
