SELECT host, count(*) AS window_count, regr_intercept(mean, records / 120) AS intercept,
    regr_slope(mean, records / 120) AS slope,
    CASE WHEN max(mean) - min(mean) > 1e-9 THEN regr_r2(mean, records / 120) END AS r_squared
FROM {{host_windows}} GROUP BY host HAVING count(*) >= 3 AND count(DISTINCT records) > 1
