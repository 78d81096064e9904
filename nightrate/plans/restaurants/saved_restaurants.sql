-- The data folder's own restaurant table.
SELECT name, rating, zipcode, prices, lat, lon FROM restaurants
