-- Per zone, the lightest weight at which each percentage of the pieces is reached.
-- uses: extract_zone_weights
WITH running AS (
    SELECT del_zn_nr, weight,
           sum(pkgbol) OVER (PARTITION BY del_zn_nr ORDER BY weight) AS reached,
           sum(pkgbol) OVER (PARTITION BY del_zn_nr) AS pieces
    FROM extract_zone_weights
    WHERE weight > 0 AND pkgbol > 0
)
SELECT del_zn_nr, "percent", pieces, min(weight) AS weight
FROM (SELECT *, unnest([10, 50, 90, 95]) AS "percent" FROM running)
WHERE reached >= ("percent" / 100 - 1e-9) * pieces
GROUP BY ALL
