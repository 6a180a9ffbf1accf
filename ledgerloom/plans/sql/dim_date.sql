-- Calendar from 2020-01-01 to 2030-12-31.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS monnr,
       strftime(d, '%b') AS monnmshort, rpad(strftime(d, '%B'), 9, ' ') AS monnmlng,
       CAST(dayofweek(d) + 1 AS INTEGER) AS dayofwknr, strftime(d, '%a') AS dayofwkshrt,
       rpad(strftime(d, '%A'), 9, ' ') AS dayofwklng, CAST(quarter(d) AS INTEGER) AS quarternr,
       'Q' || quarter(d) AS quartertxt,
       CAST(CASE WHEN CAST(d AS DATE) = last_day(CAST(d AS DATE)) THEN 1 ELSE 0 END AS INTEGER) AS iseom
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
