-- Day numbers from 1960-01-01 and text dates to calendar dates; placeholders read as missing.
SELECT cicid,
       CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure_date,
       CAST(CAST(trunc(depdate) AS INTEGER) - CAST(trunc(arrdate) AS INTEGER) AS INTEGER) AS stay_days,
       CASE WHEN length(dtadfile) = 8 THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS added_date,
       CASE WHEN length(dtaddto) = 8 THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until,
       CASE WHEN i94addr <> '99' THEN i94addr END AS state,
       CASE WHEN CAST(trunc(i94mode) AS INTEGER) <> 9 THEN CAST(trunc(i94mode) AS INTEGER) END AS mode
FROM arrival_records
