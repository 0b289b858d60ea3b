-- The zone rows without subtotals, with their weight in pounds.
SELECT nvp_bid_nr, svc_grp_nr, svc_grp_suf_nr, del_zn_nr, wgt_ms_unt_typ_cd, wgt_cgy_wgy_qy, pkgbol,
       TRY_CAST(trim(wgt_cgy_wgy_qy) AS DECIMAL(9, 2))::DOUBLE
           / CASE WHEN wgt_ms_unt_typ_cd = 'OZ' THEN 16 ELSE 1 END AS weight
FROM zone_weights
WHERE del_zn_nr <> 'ALL'
