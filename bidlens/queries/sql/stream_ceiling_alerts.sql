-- The answers above their group's ceiling.
SELECT DISTINCT response_id, nvp_bid_nr, svc_grp_nr, scored_at, incentive_freight, ceiling_incentive
FROM model_responses
JOIN (
    SELECT nvp_bid_nr, svc_grp_nr, max(ncv_max_qy) AS ceiling_incentive
    FROM incentive_cells
    SEMI JOIN ceiling_services USING (nvp_bid_nr, svc_grp_nr)
    GROUP BY ALL
) USING (nvp_bid_nr, svc_grp_nr)
WHERE product_mode IS DISTINCT FROM 'ACY' AND incentive_freight > ceiling_incentive
