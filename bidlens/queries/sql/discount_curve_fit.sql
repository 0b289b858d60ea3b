-- Per product, the least-squares line of discount on log revenue, and its residuals.
-- uses: product_totals, product_incentive_ratios
WITH points AS (
    SELECT product, ln(list_rev_wkly) AS x, targetlow_inc AS y
    FROM product_totals
    JOIN product_incentive_ratios USING (bidnumber, product)
    WHERE list_rev_wkly > 0 AND targetlow_inc BETWEEN -1e-9 AND 1 + 1e-9
),
fits AS (
    SELECT product, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY product
    HAVING max(x) - min(x) > 1e-9
)
SELECT product, count(*) AS row_count, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM points
LEFT JOIN fits USING (product)
GROUP BY ALL
