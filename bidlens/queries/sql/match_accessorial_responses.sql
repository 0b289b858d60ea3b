-- The surcharges of switched-on bids, each with the last answer that has its six codes.
SELECT a.* EXCLUDE (row_nr),
       count(DISTINCT response_id) OVER (PARTITION BY row_nr) AS match_count,
       response_id, incentive_freight, target_low, target_high
FROM (SELECT *, row_number() OVER () AS row_nr FROM accessorials) AS a
JOIN model_responses AS r
    ON r.nvp_bid_nr = a.nvp_bid_nr
   AND r.mvm_drc_cd IS NOT DISTINCT FROM a.mvm_drc_cd
   AND r.svc_fea_typ_cd IS NOT DISTINCT FROM a.svc_fea_typ_cd
   AND r.svm_typ_cd IS NOT DISTINCT FROM a.svm_typ_cd
   AND r.asy_svc_typ_cd IS NOT DISTINCT FROM a.asy_svc_typ_cd
   AND r.pkg_cha_typ_cd IS NOT DISTINCT FROM a.pkg_cha_typ_cd
   AND r.pkg_acq_mth_typ_cd IS NOT DISTINCT FROM a.pkg_acq_mth_typ_cd
WHERE product_mode = 'ACY' AND r.nvp_bid_nr LIKE '%1'
QUALIFY row_number() OVER (PARTITION BY row_nr ORDER BY scored_at DESC, response_id DESC) = 1
