SELECT * FROM best WHERE rating IS NOT NULL
