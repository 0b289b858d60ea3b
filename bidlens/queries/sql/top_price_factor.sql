-- The guidance rows at the highest factor of their bid.
SELECT * FROM target_prices
QUALIFY trg_pse_fcr_nr = max(trg_pse_fcr_nr) OVER (PARTITION BY nvp_bid_nr)
