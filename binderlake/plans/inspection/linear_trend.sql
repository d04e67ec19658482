SELECT layout, count(x + y) AS n,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_r2(y, x) END AS r2
FROM (SELECT layout, year(print_date) AS x, length(text) AS y FROM card)
GROUP BY layout
