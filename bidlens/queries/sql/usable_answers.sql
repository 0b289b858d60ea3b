-- The model's complete answers for groups that are not surcharges, each once.
SELECT DISTINCT response_id, nvp_bid_nr, svc_grp_nr, incentive_freight, target_low, target_high, scored_at
FROM model_responses
ANTI JOIN accessorials USING (nvp_bid_nr, svc_grp_nr)
WHERE product_mode IS DISTINCT FROM 'ACY' AND svc_grp_nr IS NOT NULL
  AND incentive_freight IS NOT NULL AND target_low IS NOT NULL AND target_high IS NOT NULL
