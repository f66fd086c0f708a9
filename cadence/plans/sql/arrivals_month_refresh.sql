-- The cleaned rows of one monthly extract (April 2016), repeated records kept.
SELECT CAST(i94yr AS INTEGER) AS year, CAST(i94mon AS INTEGER) AS month, i94addr AS state,
       CAST(i94cit AS INTEGER) AS origin_country, visatype AS visa_type
FROM arrival_records
WHERE i94yr = 2016 AND i94mon = 4 AND i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
