SELECT * FROM dtimes
