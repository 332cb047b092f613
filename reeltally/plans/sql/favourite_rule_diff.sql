SELECT user_id, 'retitled' AS outcome, movie_id, title, rating
FROM best WHERE rating <= 0 AND title <> ''
UNION ALL
SELECT user_id, 'dropped', NULL, NULL, NULL FROM best WHERE rating IS NULL
