-- The rows that a snapshot of all bids holds, per table and bid.
SELECT source_table, nvp_bid_nr, count(*) AS row_count
FROM (
    SELECT 'bids' AS source_table, nvp_bid_nr FROM bids
    UNION ALL SELECT 'shippers', nvp_bid_nr FROM shippers
    UNION ALL SELECT 'service_groups', nvp_bid_nr FROM service_groups
    UNION ALL SELECT 'ceiling_services', nvp_bid_nr FROM ceiling_services
    UNION ALL SELECT 'shipper_services', nvp_bid_nr FROM shipper_services
    UNION ALL SELECT 'target_prices', nvp_bid_nr FROM target_prices
    UNION ALL SELECT 'zone_weights', nvp_bid_nr FROM zone_weights WHERE del_zn_nr <> 'ALL'
    UNION ALL SELECT 'accessorials', nvp_bid_nr FROM accessorials
)
GROUP BY ALL
