-- Cleaned arrivals: a destination state that is not null and not '99', and a visa type.
SELECT CAST(i94yr AS INTEGER) AS year, CAST(i94mon AS INTEGER) AS month, i94addr AS state,
       CAST(i94cit AS INTEGER) AS origin_country, visatype AS visa_type
FROM arrival_records
WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
