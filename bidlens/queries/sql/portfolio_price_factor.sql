-- The guidance rows at the highest factor of all bids.
SELECT * FROM target_prices
QUALIFY trg_pse_fcr_nr = max(trg_pse_fcr_nr) OVER ()
