-- The service group rows with their product, if any, and their weekly list revenue.
SELECT g.*, product,
       product NOT IN ('GND_Unclassified', 'Unknown') AS is_modelled,
       bid_own_pjt_wvl_qy * nvp_bid_frt_grr_a AS revenue
FROM service_groups AS g
LEFT JOIN service_products AS p
    ON p.mvm_drc_cd = g.mvm_drc_cd AND p.svm_typ_cd = g.svc_typ_cd AND p.svc_fea_typ_cd = g.svc_fea_typ_cd
