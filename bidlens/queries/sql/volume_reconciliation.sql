-- Each group's volume beside the sums over its accounts and zones.
SELECT nvp_bid_nr, svc_grp_nr, group_volume, account_volume, zone_volume,
       CASE abs(account_volume - group_volume) <= greatest(1, 0.05 * abs(group_volume)) + 1e-9
           WHEN true THEN 'ok' WHEN false THEN 'mismatch' ELSE 'missing' END AS account_check,
       CASE abs(zone_volume - group_volume) <= greatest(1, 0.05 * abs(group_volume)) + 1e-9
           WHEN true THEN 'ok' WHEN false THEN 'mismatch' ELSE 'missing' END AS zone_check
FROM (SELECT nvp_bid_nr, svc_grp_nr, sum(bid_own_pjt_wvl_qy) AS group_volume FROM service_groups GROUP BY ALL)
FULL JOIN (
    SELECT nvp_bid_nr, svc_grp_nr, sum(shr_pjt_wvl_qy) AS account_volume FROM shipper_services GROUP BY ALL
) USING (nvp_bid_nr, svc_grp_nr)
FULL JOIN (
    SELECT nvp_bid_nr, svc_grp_nr, sum(pkgbol) FILTER (del_zn_nr <> 'ALL') AS zone_volume
    FROM zone_weights GROUP BY ALL
) USING (nvp_bid_nr, svc_grp_nr)
