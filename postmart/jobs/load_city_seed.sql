-- The city lookup as stored.
SELECT id, cityname, countryname, regionname FROM cities
