-- Each bid product's pieces as shares of the weight bands and zones.
-- uses: extract_zone_weights, classified_groups
WITH parcels AS (
    SELECT *, nullif(sum(pkgbol) OVER (PARTITION BY nvp_bid_nr, product), 0) AS pieces
    FROM extract_zone_weights
    JOIN (SELECT DISTINCT nvp_bid_nr, svc_grp_nr, product FROM classified_groups WHERE is_modelled)
        USING (nvp_bid_nr, svc_grp_nr)
)
SELECT nvp_bid_nr AS bidnumber, product,
       coalesce(sum(pkgbol) FILTER (weight <= 0.5), 0) / pieces AS "0_0_5_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 0.5 AND weight <= 1), 0) / pieces AS "0_5625_1_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 1 AND weight <= 2), 0) / pieces AS "2_2_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 2 AND weight <= 3), 0) / pieces AS "3_3_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 3 AND weight <= 4), 0) / pieces AS "4_4_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 4 AND weight <= 5), 0) / pieces AS "5_5_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 5 AND weight <= 10), 0) / pieces AS "6_10_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 10 AND weight <= 15), 0) / pieces AS "11_15_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 15 AND weight <= 20), 0) / pieces AS "16_20_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 20 AND weight <= 25), 0) / pieces AS "21_25_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 25 AND weight <= 30), 0) / pieces AS "26_30_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 30 AND weight <= 40), 0) / pieces AS "31_40_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 40 AND weight <= 50), 0) / pieces AS "41_50_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 50 AND weight <= 75), 0) / pieces AS "51_75_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 75 AND weight <= 100), 0) / pieces AS "76_100_lbs_pct",
       coalesce(sum(pkgbol) FILTER (weight > 100), 0) / pieces AS "101_535068_lbs_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '2'), 0) / pieces AS "2_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '3'), 0) / pieces AS "3_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '4'), 0) / pieces AS "4_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '5'), 0) / pieces AS "5_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '6'), 0) / pieces AS "6_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '7'), 0) / pieces AS "7_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '8'), 0) / pieces AS "8_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '44'), 0) / pieces AS "44_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '45'), 0) / pieces AS "45_pct",
       coalesce(sum(pkgbol) FILTER (del_zn_nr = '46'), 0) / pieces AS "46_pct"
FROM parcels
GROUP BY nvp_bid_nr, product, pieces
