-- The lines that have a product, with their list and freight revenue; exactly 0 counts as 0.01.
-- uses: prepare_service_lines
SELECT *,
       if(volume * list_rev_pp = 0, 0.01, volume * list_rev_pp) AS revenue,
       if(volume * list_rev_pp_freight = 0, 0.01, volume * list_rev_pp_freight) AS freight
FROM prepare_service_lines
WHERE product IS NOT NULL
