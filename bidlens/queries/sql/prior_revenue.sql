-- Each group's account rows and its revenue in the prior period.
SELECT nvp_bid_nr, svc_grp_nr, count(*) AS account_rows,
       sum(shr_pjt_wvl_qy * shr_prr_grs_rvn_a) AS prior_gross,
       sum(shr_pjt_wvl_qy * shr_prr_net_rvn_a) AS prior_net
FROM shipper_services
GROUP BY ALL
