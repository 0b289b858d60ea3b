-- The shares of every bid product, missing ones filled with their column's mean.
-- uses: zone_weight_profile, classified_groups
WITH profiles AS (
    SELECT *, "2_pct" IS NULL AS was_imputed
    FROM (SELECT DISTINCT nvp_bid_nr AS bidnumber, product FROM classified_groups WHERE is_modelled)
    LEFT JOIN zone_weight_profile USING (bidnumber, product)
)
SELECT bidnumber, product, coalesce(COLUMNS('_pct$'), avg(COLUMNS('_pct$')) OVER ()), was_imputed
FROM profiles
