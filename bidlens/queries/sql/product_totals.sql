-- The weekly amounts per bid and product.
-- uses: revenue_lines
SELECT bidnumber, product,
       sum(revenue) AS list_rev_wkly,
       sum(freight) AS list_rev_freight_wkly,
       sum(volume * marginal_cost_pp) AS marginal_cost_wkly,
       sum(volume) AS total_volume_wkly,
       sum(prior_volume) AS total_prior_volume_wkly,
       sum(volume * comp_net_rev_pp) AS comp_net_rev_wkly,
       sum(volume * target_high_rev_pp) AS target_high_rev_wkly,
       sum(volume * target_low_rev_pp) AS target_low_rev_wkly,
       sum(priornetrevenue) AS priornetrevenue_wkly,
       sum(priorgrossrevenue) AS priorgrossrevenue_wkly,
       sum(volume * comp_keyed_rev_pp) AS comp_keyed_rev_wkly,
       sum(volume * comp_est_rev_pp) AS comp_est_rev_wkly
FROM revenue_lines
GROUP BY ALL
