-- The win rate per band of the price index.
-- uses: latest_target_prices
WITH indexes AS (
    SELECT nvp_bid_sts_cd <> 'R' AS is_won,
           100 * sum(bid_own_pjt_wvl_qy * svc_grp_trg_pse_a) / sum(bid_own_pjt_wvl_qy * cpe_etm_rpp_a)
               AS price_index
    FROM bids
    JOIN service_groups USING (nvp_bid_nr)
    JOIN latest_target_prices USING (nvp_bid_nr, svc_grp_nr)
    WHERE nvp_bid_sts_cd IN ('A', 'C', 'O', 'R')
      AND bid_own_pjt_wvl_qy > 0 AND svc_grp_trg_pse_a > 0 AND cpe_etm_rpp_a > 0
    GROUP BY nvp_bid_nr, is_won
)
SELECT least(greatest(5 * floor((price_index + 1e-9) / 5), 70), 130)::INTEGER AS index_band,
       count(*) AS bid_count, count(*) FILTER (is_won) AS won, won / bid_count AS win_rate,
       avg(price_index) AS mean_index
FROM indexes
GROUP BY index_band
