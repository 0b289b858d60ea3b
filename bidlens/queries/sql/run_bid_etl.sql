-- The rows and bids in each table that a full run writes.
-- uses: validate_extract, transform_bid_headers, transform_service_lines, product_totals
SELECT 'validate_extract' AS output_name, count(*) AS row_count, count(DISTINCT nvp_bid_nr) AS bid_count
FROM validate_extract
UNION ALL SELECT 'transform_bid_headers', count(*), count(DISTINCT bidnumber) FROM transform_bid_headers
UNION ALL SELECT 'transform_service_lines', count(*), count(DISTINCT bidnumber) FROM transform_service_lines
UNION ALL SELECT 'master_table', count(*), count(DISTINCT bidnumber) FROM product_totals
UNION ALL SELECT 'publish_incentives', count(*), count(DISTINCT nvp_bid_nr) FROM incentive_cells
