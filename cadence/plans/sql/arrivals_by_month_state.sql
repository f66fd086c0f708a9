-- Cleaned arrivals per extract year, month and destination state.
SELECT CAST(i94yr AS INTEGER) AS year, CAST(i94mon AS INTEGER) AS month, i94addr AS state, COUNT(*) AS arrivals
FROM arrival_records
WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
GROUP BY 1, 2, 3
