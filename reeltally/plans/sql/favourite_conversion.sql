SELECT movie_id, title, n AS n_raters, n_fans, n_fans / n AS share,
       (share + z * z / (2 * n) - z * sqrt(share * (1 - share) / n + z * z / (4 * n * n)))
           / (1 + z * z / n) AS share_floor
FROM fans
JOIN (SELECT movie_id, count(*) AS n, 1.96::DOUBLE AS z FROM highest GROUP BY 1) USING (movie_id)
