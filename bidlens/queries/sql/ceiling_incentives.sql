-- The stored incentives of groups with a ceiling, with the groups' codes.
SELECT DISTINCT nvp_bid_nr, svc_grp_nr, rcm_ncv_qy, ncv_min_qy, ncv_max_qy,
       mvm_drc_cd, svc_typ_cd, svc_fea_typ_cd
FROM service_groups
JOIN incentive_cells USING (nvp_bid_nr, svc_grp_nr)
SEMI JOIN ceiling_services USING (nvp_bid_nr, svc_grp_nr)
