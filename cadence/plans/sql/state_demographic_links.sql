-- Each city once, with its largest known figures; states by their cities and arrivals.
WITH cities AS (
    SELECT state_code, city, max(total_population) AS total_population, max(foreign_born) AS foreign_born, max(median_age) AS median_age
    FROM city_demographics WHERE state_code IS NOT NULL
    GROUP BY state_code, city
),
states AS (
    SELECT state_code AS state, count(*) AS cities, CAST(sum(total_population) AS BIGINT) AS population,
           sum(foreign_born) / nullif(sum(total_population) FILTER (foreign_born IS NOT NULL), 0) AS foreign_born_share,
           sum(median_age * total_population) / nullif(sum(total_population) FILTER (median_age IS NOT NULL), 0) AS median_age
    FROM cities GROUP BY state_code
),
arrivals AS (
    SELECT i94addr AS state, count(*) AS arrivals FROM arrival_records
    WHERE i94addr IS NOT NULL AND i94addr <> '99' AND visatype IS NOT NULL
    GROUP BY i94addr
)
SELECT state, arrivals, cities, population, foreign_born_share, median_age, 1000.0 * arrivals / nullif(population, 0) AS arrivals_per_1000
FROM arrivals JOIN states USING (state)
