-- City rows with a state code, nine renamed columns.
SELECT state_code, city, race, median_age, male_population, female_population,
       number_of_veterans AS veterans, foreign_born, count
FROM city_demographics
WHERE state_code IS NOT NULL
