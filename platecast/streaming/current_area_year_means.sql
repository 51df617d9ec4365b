-- The means by area and year once all inspections have arrived.
-- Uses: area_year_means
SELECT * EXCLUDE (location) FROM area_year_means
