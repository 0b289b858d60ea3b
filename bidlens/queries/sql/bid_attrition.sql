-- The first gap in each bid's input.
-- uses: classified_groups
SELECT bid AS nvp_bid_nr,
       CASE WHEN bid NOT IN (SELECT nvp_bid_nr FROM service_groups) THEN 'no_service_groups'
            WHEN bid NOT IN (SELECT nvp_bid_nr FROM classified_groups WHERE product IS NOT NULL)
                THEN 'no_mapped_product'
            WHEN bid NOT IN (SELECT nvp_bid_nr FROM classified_groups WHERE is_modelled)
                THEN 'only_unreliable_products'
            WHEN bid NOT IN (SELECT nvp_bid_nr FROM bids) THEN 'no_header'
            WHEN bid NOT IN (SELECT nvp_bid_nr FROM shippers) THEN 'no_shippers'
            WHEN bid NOT IN (SELECT nvp_bid_nr FROM shipper_services WHERE shr_ac_nr IS NOT NULL)
                THEN 'no_shipper_services'
            WHEN bid NOT IN (SELECT nvp_bid_nr FROM target_prices WHERE trg_pse_fcr_nr IS NOT NULL)
                THEN 'no_target_prices'
            ELSE 'complete' END AS outcome,
       bid IN (SELECT nvp_bid_nr FROM classified_groups WHERE is_modelled) AS in_master
FROM (
    SELECT nvp_bid_nr AS bid FROM bids
    UNION SELECT nvp_bid_nr FROM shippers
    UNION SELECT nvp_bid_nr FROM service_groups
    UNION SELECT nvp_bid_nr FROM shipper_services
    UNION SELECT nvp_bid_nr FROM target_prices
)
