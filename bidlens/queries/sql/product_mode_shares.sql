-- Each product's mode, its bid's revenue per mode, and its shares.
-- uses: product_totals
WITH modes AS (
    SELECT *,
           CASE WHEN product IN ('GND_Com', 'GND_Resi', 'GND_USPS') THEN 'GND'
                WHEN product IN ('1DA', '2DA', '3DA') THEN 'AIR'
                WHEN product IN ('Import', 'Export') THEN 'IE'
                WHEN product IN ('GND_CWT', 'Air_CWT') THEN upper(product)
                ELSE 'Unknown' END AS product_mode
    FROM product_totals
)
SELECT bidnumber, product,
       sum(if(product_mode = 'GND', list_rev_wkly, 0)) OVER bid AS mode_gnd_listrev,
       sum(if(product_mode = 'AIR', list_rev_wkly, 0)) OVER bid AS mode_air_listrev,
       sum(if(product_mode = 'IE', list_rev_wkly, 0)) OVER bid AS mode_imp_exp_listrev,
       list_rev_wkly / nullif(sum(list_rev_wkly) OVER bid, 0) AS pct_product_rev,
       list_rev_wkly / nullif(CASE product_mode WHEN 'GND' THEN mode_gnd_listrev
                                                WHEN 'AIR' THEN mode_air_listrev
                                                ELSE mode_imp_exp_listrev END, 0) AS mode_weight,
       product_mode,
       bidnumber || '_' || product AS bidnumberproduct
FROM modes
WINDOW bid AS (PARTITION BY bidnumber)
