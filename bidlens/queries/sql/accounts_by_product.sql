-- The exact number of accounts per product and year, which the sketches estimate.
-- uses: classified_groups, labelled_bids
SELECT product, year(initiated_at)::INTEGER AS bid_year, count(DISTINCT shr_ac_nr) AS accounts
FROM shipper_services
JOIN classified_groups USING (nvp_bid_nr, svc_grp_nr)
JOIN labelled_bids USING (nvp_bid_nr)
WHERE shr_ac_nr IS NOT NULL AND product IS NOT NULL AND initiated_at IS NOT NULL
GROUP BY GROUPING SETS ((product, bid_year), (product))
