-- Cleaned arrivals per destination state and visa type.
SELECT i94addr AS state, visatype AS visa_type, COUNT(*) AS arrivals
FROM arrival_records
WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
GROUP BY 1, 2
