-- Gaps, range and spread of each numeric product feature.
-- uses: product_features
WITH numbers AS (
    SELECT * EXCLUDE (bidnumber, comp_fedex, comp_3rdparty, comp_ae_keyed_flag, major_competitor, billing_tier,
                      product_mode, bidnumberproduct)
    FROM product_features
)
SELECT product, feature, count(*) AS row_count, count(*) - count(amount) AS null_count,
       min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, stddev_pop(amount) AS stddev_value
FROM numbers UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (product))))
GROUP BY ALL
