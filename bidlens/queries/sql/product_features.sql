-- All product-level columns.
-- uses: product_totals, product_incentive_ratios, product_competitor_profile
-- uses: product_density_and_tier, product_mode_shares
SELECT *
FROM product_totals
JOIN product_incentive_ratios USING (bidnumber, product)
JOIN product_competitor_profile USING (bidnumber, product)
JOIN product_density_and_tier USING (bidnumber, product)
JOIN product_mode_shares USING (bidnumber, product)
