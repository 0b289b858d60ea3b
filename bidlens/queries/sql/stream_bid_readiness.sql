-- Each bid's rows in the five inputs of the transform, and the inputs that it lacks.
-- uses: validate_extract
SELECT nvp_bid_nr,
       bids_rows + shippers_rows + service_groups_rows + shipper_services_rows + target_prices_rows AS row_count,
       concat_ws(',', if(bids_rows = 0, 'bids', NULL),
                      if(shippers_rows = 0, 'shippers', NULL),
                      if(service_groups_rows = 0, 'service_groups', NULL),
                      if(shipper_services_rows = 0, 'shipper_services', NULL),
                      if(target_prices_rows = 0, 'target_prices', NULL)) AS missing_sources,
       is_valid AS is_ready
FROM validate_extract
WHERE row_count > 0
