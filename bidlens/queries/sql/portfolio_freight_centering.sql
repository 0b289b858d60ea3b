-- The freight share centred on the portfolio's mean.
-- uses: product_incentive_ratios
SELECT bidnumber, product, pct_rev_freight,
       pct_rev_freight - avg(pct_rev_freight) OVER () AS pct_rev_freight_centered
FROM product_incentive_ratios
