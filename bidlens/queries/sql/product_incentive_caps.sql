-- The cap of each bid product's revenue band.
-- uses: product_totals
SELECT bidnumber, t.product, list_rev_wkly, min_list_rev_wkly, off_inc_cap
FROM product_totals AS t
LEFT JOIN incentive_caps AS c
    ON c.product = t.product
   AND round(list_rev_wkly, 4) >= min_list_rev_wkly AND round(list_rev_wkly, 4) < max_list_rev_wkly
QUALIFY row_number() OVER (PARTITION BY bidnumber, t.product ORDER BY min_list_rev_wkly DESC) = 1
