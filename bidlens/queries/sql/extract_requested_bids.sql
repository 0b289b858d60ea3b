-- What a snapshot of the open proposals holds, per table.
-- uses: extract_bid_snapshot
WITH requested AS (SELECT DISTINCT nvp_bid_nr FROM bids WHERE nvp_bid_sts_cd = 'P'),
found AS (SELECT * FROM extract_bid_snapshot JOIN requested USING (nvp_bid_nr))
SELECT source_table,
       coalesce(sum(row_count), 0)::BIGINT AS row_count,
       count(nvp_bid_nr) AS bids_found,
       (SELECT count(*) FROM requested) - count(nvp_bid_nr) AS bids_missing
FROM (VALUES ('bids'), ('shippers'), ('service_groups'), ('ceiling_services'), ('shipper_services'),
             ('target_prices'), ('zone_weights'), ('accessorials')) AS names (source_table)
LEFT JOIN found USING (source_table)
GROUP BY source_table
