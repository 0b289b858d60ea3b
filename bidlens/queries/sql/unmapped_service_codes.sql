-- The codes without a product, with the product of their tidied form.
-- uses: classified_groups
SELECT g.mvm_drc_cd, g.svc_typ_cd, g.svc_fea_typ_cd,
       count(*) AS line_count, count(DISTINCT nvp_bid_nr) AS bid_count, sum(revenue) AS list_rev,
       p.product AS suggested_product
FROM classified_groups AS g
LEFT JOIN service_products AS p
    ON p.mvm_drc_cd = upper(trim(g.mvm_drc_cd, ' '))
   AND p.svm_typ_cd = upper(trim(g.svc_typ_cd, ' '))
   AND p.svc_fea_typ_cd = upper(trim(g.svc_fea_typ_cd, ' '))
WHERE g.product IS NULL
GROUP BY ALL
