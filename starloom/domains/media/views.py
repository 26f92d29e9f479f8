"""SQL view definitions for the film warehouse."""

RATED_MOVIES_CTE = """
WITH films AS (
  SELECT * FROM {dim_title} JOIN {fact_ratings} USING (title_key, tconst) WHERE title_type = 'movie'
)"""

TOP_RATED_MOVIES = """
SELECT primary_title, start_year, runtime_minutes, average_rating, num_votes, weighted_rating
FROM films
WHERE num_votes >= 10000
ORDER BY weighted_rating DESC, num_votes DESC, tconst
LIMIT 250
"""

GENRE_PERFORMANCE = """
SELECT genre,
       count(*) AS title_count,
       sum(num_votes) AS total_votes,
       round(avg(average_rating), 2) AS avg_rating,
       round(avg(runtime_minutes)) AS avg_runtime
FROM films
JOIN {bridge_title_genre} USING (title_key)
JOIN {dim_genre} USING (genre_key)
GROUP BY ALL
ORDER BY avg_rating DESC
"""

MOVIES_BY_DECADE = """
SELECT start_year div 10 * 10 AS decade,
       count(*) AS movie_count,
       round(avg(average_rating), 2) AS avg_rating,
       round(avg(num_votes)) AS avg_votes,
       round(avg(runtime_minutes)) AS avg_runtime
FROM films
WHERE start_year >= 1920
GROUP BY ALL
ORDER BY decade
"""

PROLIFIC_ACTORS = """
WITH careers AS (
  SELECT person_key,
         count(DISTINCT title_key) AS total_credits,
         sum(num_votes) AS total_votes,
         round(avg(average_rating), 2) AS avg_film_rating
  FROM {fact_credits}
  JOIN {fact_ratings} USING (title_key)
  WHERE category IN ('actor', 'actress')
  GROUP BY ALL
)
SELECT person_name, birth_year, careers.* EXCEPT (person_key)
FROM careers
JOIN {dim_person} USING (person_key)
WHERE total_credits >= 10
ORDER BY total_credits DESC, nconst
LIMIT 100
"""

VIEWS = {
    "v_top_rated_movies": RATED_MOVIES_CTE + TOP_RATED_MOVIES,
    "v_genre_performance": RATED_MOVIES_CTE + GENRE_PERFORMANCE,
    "v_prolific_actors": PROLIFIC_ACTORS,
    "v_movies_by_decade": RATED_MOVIES_CTE + MOVIES_BY_DECADE,
}
