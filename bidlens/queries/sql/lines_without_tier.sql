-- One line per service group row, with everything but the billing tier.
-- uses: collapse_target_prices, prior_revenue
SELECT nvp_bid_nr AS bidnumber, svc_grp_nr, mvm_drc_cd, svc_typ_cd AS svm_typ_cd, pkg_cha_typ_cd, svc_fea_typ_cd,
       calc_cube_package_density AS true_density,
       if(cpe_crr_nr IN (15, 16, 60, 83), 'FedEx', 'Other') AS competitor, cpe_crr_nr,
       bid_own_pjt_wvl_qy AS volume, bid_cus_prr_wvl_qy AS prior_volume,
       nvp_bid_frt_grr_a AS list_rev_pp, own_prj_grs_rpp_a AS list_rev_pp_freight,
       bid_mrg_cpp_a AS marginal_cost_pp, bid_fa_cpp_a AS fully_allocated_cost_pp,
       cpe_svc_rpp_a AS comp_keyed_rev_pp, cpe_etm_rpp_a AS comp_est_rev_pp,
       if(cpe_svc_rpp_a = 0, cpe_etm_rpp_a, cpe_svc_rpp_a) AS comp_net_rev_pp,
       prior_gross / 13 AS priorgrossrevenue, prior_net / 13 AS priornetrevenue,
       svc_grp_trg_pse_a AS target_nominal_rev_pp, svc_trg_low_rng_a AS target_low_rev_pp,
       svc_trg_hi_rng_a AS target_high_rev_pp
FROM service_groups
LEFT JOIN collapse_target_prices USING (nvp_bid_nr, svc_grp_nr)
LEFT JOIN prior_revenue USING (nvp_bid_nr, svc_grp_nr)
