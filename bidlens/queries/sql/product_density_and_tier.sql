-- Revenue-weighted density and the most frequent billing tier per bid and product.
-- uses: revenue_lines
SELECT bidnumber, product,
       sum(density * revenue) AS density_sum,
       density_sum / nullif(sum(revenue), 0) AS true_density,
       first(tier ORDER BY tier_lines DESC, tier) AS billing_tier
FROM (
    SELECT bidnumber, product, revenue, true_density AS density, billing_tier AS tier,
           count(billing_tier) OVER (PARTITION BY bidnumber, product, billing_tier) AS tier_lines
    FROM revenue_lines
)
GROUP BY bidnumber, product
