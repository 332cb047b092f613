WITH votes AS (
    SELECT movie_id, rating FROM valid WHERE rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC
    ) = 1
),
scores AS (
    SELECT movie_id, count(*) AS n_votes,
           (sum(rating) + 25 * (SELECT avg(rating) FROM votes)) / (count(*) + 25) AS score
    FROM votes GROUP BY movie_id
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, coalesce(title, '') AS title, n_votes, score
FROM scores LEFT JOIN titles USING (movie_id)
QUALIFY place <= 100
