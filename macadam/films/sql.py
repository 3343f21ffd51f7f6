"""DuckDB reference queries for the film analyses, over views named after the raw tables.

The tests compare the output of the Spark jobs against these queries.
"""

RATING_CTES = """
WITH
votes AS (SELECT DISTINCT * FROM ratings WHERE rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)),
film_genres AS (
    SELECT DISTINCT movieid, trim(piece, ' ') AS genre
    FROM (SELECT movieid, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre <> ''),
rated AS (
    SELECT movieid, title, count(*) AS n_votes, avg(rating) AS mean_rating
    FROM votes JOIN movies USING (movieid) GROUP BY ALL HAVING n_votes >= 10)
"""

TOP_RATED = f"""{RATING_CTES}
SELECT row_number() OVER (ORDER BY mean_rating DESC, movieid)::INT AS position, *
FROM rated QUALIFY position <= 20
"""

RANKING_BY_GENRE = f"""{RATING_CTES}
SELECT genre, movieid, title, n_votes, mean_rating,
    dense_rank() OVER (PARTITION BY genre ORDER BY mean_rating DESC)::INT AS rank
FROM rated JOIN film_genres USING (movieid) QUALIFY rank <= 5
"""

GENRE_POPULARITY = f"""{RATING_CTES}
SELECT genre, count(*) AS n_votes, count(DISTINCT movieid) AS n_movies, avg(rating) AS mean_rating,
    100 * count(*) / (SELECT count(*) FROM votes) AS pct_of_votes
FROM votes LEFT JOIN film_genres USING (movieid) GROUP BY genre
"""

USER_ACTIVITY = f"""{RATING_CTES}
SELECT userid, count(*) AS n_votes, avg(rating) AS mean_rating, min(rated_at) AS first_at,
    max(rated_at) AS last_at, 100 * count(*) / (SELECT count(*) FROM votes) AS pct_of_votes
FROM votes GROUP BY userid
"""

MONTHLY_TREND = f"""{RATING_CTES},
months AS (
    SELECT date_trunc('month', rated_at)::DATE AS month, count(*) AS n_votes,
        avg(rating) AS mean_rating
    FROM votes GROUP BY month)
SELECT *,
    (SELECT avg(rating) FROM votes
     WHERE rated_at >= month - INTERVAL 11 MONTHS
        AND rated_at < month + INTERVAL 1 MONTH) AS mean_12m
FROM months
"""

EXACT_GENRE_AUDIENCE = f"""{RATING_CTES}
SELECT genre, year(rated_at)::INT AS rating_year, count(*) AS n_votes,
    count(DISTINCT userid) AS n_users
FROM votes JOIN film_genres USING (movieid) GROUP BY genre, ROLLUP (rating_year)
"""

SIMILAR_FILMS = f"""{RATING_CTES},
fans AS (
    SELECT userid, movieid, title, count(*) OVER (PARTITION BY movieid) AS n
    FROM votes JOIN movies USING (movieid) WHERE rating >= 4),
pairs AS (
    SELECT a.movieid, a.title, b.movieid AS similar_movieid, b.title AS similar_title,
        count(*) AS n_common, count(*) / (max(a.n) + max(b.n) - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.userid = b.userid AND a.movieid <> b.movieid
    GROUP BY ALL HAVING n_common >= 3)
SELECT movieid, title,
    row_number() OVER (PARTITION BY movieid ORDER BY similarity DESC, similar_movieid)::INT
        AS position,
    similar_movieid, similar_title, n_common, similarity
FROM pairs QUALIFY position <= 10
"""

TRAINING_RATINGS = f"{RATING_CTES} FROM votes WHERE rated_at < '2024-01-01'"

HOLDOUT_RATINGS = f"""{RATING_CTES}, earlier AS ({TRAINING_RATINGS})
SELECT userid, movieid, rating FROM votes
WHERE rated_at >= '2024-01-01'
    AND userid IN (SELECT userid FROM earlier) AND movieid IN (SELECT movieid FROM earlier)
"""
