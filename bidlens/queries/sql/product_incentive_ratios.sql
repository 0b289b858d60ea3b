-- Incentives and ratios per bid and product.
-- uses: product_totals
SELECT bidnumber, product,
       1 - target_high_rev_wkly / nullif(list_rev_freight_wkly, 0) AS targethigh_inc,
       1 - target_low_rev_wkly / nullif(list_rev_freight_wkly, 0) AS targetlow_inc,
       1 - priornetrevenue_wkly / nullif(priorgrossrevenue_wkly, 0) AS prior_incentive,
       CASE WHEN total_volume_wkly = 0 THEN if(total_prior_volume_wkly > 0, 0, NULL)
            WHEN total_prior_volume_wkly / total_volume_wkly > 1 THEN 0
            ELSE 1 - total_prior_volume_wkly / total_volume_wkly END AS pct_new_vol,
       marginal_cost_wkly / nullif(list_rev_wkly, 0) AS gross_or_ratio,
       list_rev_freight_wkly / nullif(list_rev_wkly, 0) AS pct_rev_freight,
       pct_rev_freight - avg(pct_rev_freight) OVER (PARTITION BY bidnumber) AS pct_rev_freight_centered,
       targethigh_inc AS target_high_incentive
FROM product_totals
