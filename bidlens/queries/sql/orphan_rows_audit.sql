-- Per relation, the child rows without a parent row.
WITH relations (child_table, parent_table) AS (
    VALUES ('shippers', 'bids'), ('service_groups', 'bids'),
           ('shipper_services', 'bids'), ('target_prices', 'bids'),
           ('zone_weights', 'bids'), ('ceiling_services', 'bids'),
           ('incentive_cells', 'bids'), ('accessorials', 'bids'),
           ('shipper_services', 'service_groups'), ('target_prices', 'service_groups'),
           ('zone_weights', 'service_groups'), ('ceiling_services', 'service_groups'),
           ('incentive_cells', 'service_groups'), ('accessorials', 'service_groups'),
           ('shipper_services', 'shippers')
),
children AS (
    SELECT 'shippers' AS child_table, nvp_bid_nr, NULL AS svc_grp_nr, NULL AS shr_ac_nr FROM shippers
    UNION ALL SELECT 'service_groups', nvp_bid_nr, svc_grp_nr, NULL FROM service_groups
    UNION ALL SELECT 'shipper_services', nvp_bid_nr, svc_grp_nr, shr_ac_nr FROM shipper_services
    UNION ALL SELECT 'target_prices', nvp_bid_nr, svc_grp_nr, NULL FROM target_prices
    UNION ALL SELECT 'zone_weights', nvp_bid_nr, svc_grp_nr, NULL FROM zone_weights
    UNION ALL SELECT 'ceiling_services', nvp_bid_nr, svc_grp_nr, NULL FROM ceiling_services
    UNION ALL SELECT 'incentive_cells', nvp_bid_nr, svc_grp_nr, NULL FROM incentive_cells
    UNION ALL SELECT 'accessorials', nvp_bid_nr, svc_grp_nr, NULL FROM accessorials
),
parents AS (
    SELECT 'bids' AS parent_table, nvp_bid_nr, '' AS detail, true AS found FROM bids
    UNION SELECT 'service_groups', nvp_bid_nr, svc_grp_nr, true FROM service_groups
    UNION SELECT 'shippers', nvp_bid_nr, shr_ac_nr, true FROM shippers
),
checked AS (
    SELECT child_table, parent_table, nvp_bid_nr,
           CASE parent_table WHEN 'bids' THEN '' WHEN 'shippers' THEN shr_ac_nr ELSE svc_grp_nr END AS detail
    FROM relations
    JOIN children USING (child_table)
    WHERE detail IS NOT NULL
)
SELECT child_table, parent_table,
       count(nvp_bid_nr) AS checked_rows,
       count(nvp_bid_nr) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT nvp_bid_nr) FILTER (found IS NULL) AS orphan_bids
FROM relations
LEFT JOIN checked USING (child_table, parent_table)
LEFT JOIN parents USING (parent_table, nvp_bid_nr, detail)
GROUP BY ALL
