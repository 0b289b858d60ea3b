-- Each account's earlier bids, found by comparing every two of its bids.
-- uses: labelled_bids
WITH offers AS (
    SELECT DISTINCT shr_ac_nr, nvp_bid_nr, nvp_bid_sts_cd AS status, initiated_at, status_at
    FROM shippers
    JOIN labelled_bids USING (nvp_bid_nr)
    WHERE shr_ac_nr IS NOT NULL AND initiated_at IS NOT NULL
)
SELECT this.shr_ac_nr, this.nvp_bid_nr,
       count(earlier.nvp_bid_nr) AS prior_bids,
       count(*) FILTER (earlier.status IN ('A', 'C', 'O') AND earlier.status_at < this.initiated_at) AS prior_wins,
       count(*) FILTER (earlier.status = 'R' AND earlier.status_at < this.initiated_at) AS prior_losses,
       floor(min(epoch(this.initiated_at) - epoch(earlier.initiated_at)) / 86400)::BIGINT AS days_since_previous
FROM offers AS this
LEFT JOIN offers AS earlier ON earlier.shr_ac_nr = this.shr_ac_nr AND earlier.initiated_at < this.initiated_at
GROUP BY ALL
