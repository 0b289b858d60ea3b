-- Each bid's summed amounts, ratios and classes.
-- uses: product_totals
SELECT *,
       1 - priornetrevenue_wkly / nullif(priorgrossrevenue_wkly, 0) AS prior_incentive,
       CASE WHEN total_volume_wkly = 0 THEN if(total_prior_volume_wkly > 0, 0, NULL)
            WHEN total_prior_volume_wkly / total_volume_wkly > 1 THEN 0
            ELSE 1 - total_prior_volume_wkly / total_volume_wkly END AS pct_new_vol,
       CASE WHEN pct_new_vol > 0.6 + 1e-9 THEN 'CONVERSION_Prod'
            WHEN pct_new_vol <= 0.2 + 1e-9 THEN 'RETENTION_Prod'
            ELSE 'PENETRATION_Prod' END AS product_reqreason_desc,
       marginal_cost_wkly / nullif(list_rev_wkly, 0) AS gross_or_ratio,
       list_rev_freight_wkly / nullif(list_rev_wkly, 0) AS pct_rev_freight,
       if(list_rev_wkly < 200 - 1e-9, 1, 0) AS list_rev_wkly_lessthan200
FROM (SELECT bidnumber, sum(COLUMNS('_wkly$')) FROM product_totals GROUP BY bidnumber)
