-- The lines with their product, without the unreliable products.
-- uses: transform_service_lines
SELECT l.*, product
FROM transform_service_lines AS l
LEFT JOIN service_products USING (mvm_drc_cd, svm_typ_cd, svc_fea_typ_cd)
WHERE product IS NULL OR product NOT IN ('GND_Unclassified', 'Unknown')
