-- Net freight revenue before and after the recommendations.
-- uses: classified_groups, final_recommendations
SELECT product, switched_on, count(*) AS line_count, sum(freight) AS freight_rev,
       sum(freight * (1 - previous)) AS net_rev_before,
       sum(freight * (1 - incentive_freight)) AS net_rev_after,
       count(*) FILTER (incentive_freight > previous) AS lines_raised,
       count(*) FILTER (incentive_freight < previous) AS lines_lowered
FROM (SELECT *, bid_own_pjt_wvl_qy * own_prj_grs_rpp_a AS freight FROM classified_groups)
JOIN final_recommendations USING (nvp_bid_nr, svc_grp_nr)
JOIN (
    SELECT nvp_bid_nr, svc_grp_nr, max(rcm_ncv_qy) AS previous
    FROM incentive_cells WHERE ncv_dtr_dat_typ_cd = 'P' GROUP BY ALL
) USING (nvp_bid_nr, svc_grp_nr)
WHERE freight IS NOT NULL AND previous IS NOT NULL
GROUP BY ALL
