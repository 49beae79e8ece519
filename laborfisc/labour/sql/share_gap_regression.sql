SELECT count(*) AS n,
       CASE WHEN count(DISTINCT share_pct) > 1 THEN regr_slope(gap_pct, share_pct) END AS slope,
       avg(gap_pct) - slope * avg(share_pct) AS intercept,
       CASE WHEN slope IS NULL THEN NULL WHEN count(DISTINCT gap_pct) = 1 THEN 1
            ELSE corr(gap_pct, share_pct) ** 2 END AS r2
FROM ${sector_gap_ranking}
