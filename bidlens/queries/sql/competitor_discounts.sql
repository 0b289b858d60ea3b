-- All keyed discounts of each product in rising order, whose percentiles the sketches estimate.
-- uses: classified_groups
SELECT product, list_sort(list(1 - cpe_svc_rpp_a / own_prj_grs_rpp_a)) AS discounts
FROM classified_groups
WHERE product IS NOT NULL AND cpe_svc_rpp_a > 0 AND own_prj_grs_rpp_a > 0
GROUP BY product
