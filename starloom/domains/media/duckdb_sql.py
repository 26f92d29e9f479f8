"""DuckDB SQL reference implementations of the movie and TV show queries."""

from starloom.domains.duckdb_dialect import (
    split_comma_list,
    date_key,
    hash_key,
    integer,
    json_integer,
    json_items,
    json_number,
    json_text,
    number,
    rounded,
    usable,
    parse_date,
)

CATALOG_CTE = rf"""
fields AS (
  SELECT line_seq, file_name,
         list_transform(string_split(line_text, chr(9)), lambda cell: nullif(cell, '\N')) AS f
  FROM title_dump
), firsts AS (
  SELECT DISTINCT ON (file_name, f[1]) * FROM fields WHERE f[1] <> '' ORDER BY line_seq
), ratings AS (
  SELECT f[1] AS tconst, {number("f[2]")} AS average_rating,
         coalesce({integer("f[3]")}, 0) AS num_votes,
         (num_votes * round(average_rating * 1e9)::hugeint + 175e12::hugeint) AS dividend,
         (num_votes + 25000) * 1e7::hugeint AS divisor,
         if(num_votes > 0 AND average_rating > 0,
            (2 * dividend + divisor - 1 + dividend // divisor % 2) // (2 * divisor) / 100,
            NULL) AS weighted_rating
  FROM firsts WHERE file_name = 'ratings'
), titles AS (
  SELECT f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title,
         {integer("f[6]", "int")} AS start_year, {integer("f[8]", "int")} AS runtime_minutes,
         coalesce(f[5] = '1', false) AS is_adult, coalesce({split_comma_list("f[9]")}, []) AS genres,
         average_rating, num_votes, weighted_rating
  FROM firsts LEFT JOIN ratings ON f[1] = ratings.tconst
  WHERE file_name = 'titles' AND f[2] IN ('movie', 'tvSeries', 'tvMiniSeries', 'short')
), people AS (
  SELECT f[1] AS nconst, f[2] AS person_name, {integer("f[3]", "int")} AS birth_year
  FROM firsts WHERE file_name = 'names'
), credits AS (
  SELECT f[1] AS tconst, {integer("f[2]", "int")} AS billing, f[3] AS nconst,
         first(f[4] ORDER BY line_seq) AS category
  FROM fields WHERE file_name = 'principals' AND f[3] <> '' GROUP BY ALL
)"""

MEDIA_WAREHOUSE_LOAD = f"""WITH {CATALOG_CTE}
SELECT tconst, {hash_key("'title'", "tconst")} AS title_key, title_type, primary_title, start_year,
       runtime_minutes, is_adult, average_rating, num_votes, weighted_rating,
       len(list_distinct(genres)) AS genre_count, genres[1] AS primary_genre,
       count(nconst) AS credit_count, count(*) FILTER (billing <= 3) AS lead_count
FROM titles LEFT JOIN credits USING (tconst) GROUP BY ALL
"""

TOP_RATED_MOVIES = f"""WITH {CATALOG_CTE}
SELECT row_number() OVER (ORDER BY weighted_rating DESC, num_votes DESC, tconst)::int AS place,
       tconst, primary_title, start_year, average_rating, num_votes, weighted_rating
FROM titles WHERE title_type = 'movie' AND average_rating > 0 AND num_votes >= 10000
QUALIFY place <= 250
"""

EMPIRICAL_BAYES_RATINGS = f"""WITH {CATALOG_CTE}
SELECT tconst, average_rating, num_votes, quantile_cont(num_votes, 0.25) OVER () AS prior_votes,
       avg(average_rating) OVER () AS prior_rating,
       prior_rating + (average_rating - prior_rating) * num_votes / (num_votes + prior_votes)
         AS weighted_rating
FROM titles WHERE average_rating IS NOT NULL AND num_votes > 0
"""

TITLE_GENRE_ANALYSIS = f"""WITH {CATALOG_CTE},
totals AS (
  SELECT genre, count(*) AS title_count, avg(average_rating) AS avg_rating,
         coalesce(sum(num_votes), 0)::bigint AS total_votes,
         if(title_count >= 100, round(avg_rating, 11), NULL) AS merit
  FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM titles) GROUP BY genre
)
SELECT * EXCLUDE (merit), row_number() OVER (ORDER BY title_count DESC, genre)::int AS size_rank,
       if(merit IS NULL, NULL, row_number() OVER (ORDER BY merit DESC, genre))::int AS rating_rank
FROM totals
"""

TITLE_RATING_TRENDS = f"""WITH {CATALOG_CTE},
grouped AS (
  SELECT 'all' AS breakdown, '' AS group_name, * FROM titles
  UNION ALL SELECT 'type', title_type, * FROM titles
  UNION ALL
  SELECT 'decade', start_year // 10 * 10 || 's', * FROM titles
  WHERE start_year BETWEEN 1900 AND 2025
  UNION ALL SELECT 'year', start_year::varchar, * FROM titles WHERE start_year BETWEEN 2015 AND 2025
  UNION ALL
  SELECT 'band', low || '-' || high, titles.* FROM titles
  JOIN (VALUES (0, 2), (2, 4), (4, 5), (5, 6), (6, 7), (7, 8), (8, 9), (9, 10)) bands(low, high)
    ON average_rating > low AND average_rating <= high
)
SELECT breakdown, group_name, count(*) AS title_count, sum(num_votes)::bigint AS total_votes,
       trunc(avg(num_votes))::bigint AS avg_votes, avg(average_rating) AS avg_rating,
       median(average_rating) AS median_rating
FROM grouped WHERE num_votes IS NOT NULL GROUP BY ALL
"""

TALENT_LEADERS = f"""WITH {CATALOG_CTE},
careers AS (
  SELECT nconst, person_name, replace(category, 'actress', 'actor') AS part,
         count(DISTINCT tconst) AS title_count, avg(average_rating) AS avg_rating,
         coalesce(sum(num_votes), 0)::bigint AS total_votes
  FROM credits JOIN titles USING (tconst) JOIN people USING (nconst)
  WHERE person_name IS NOT NULL GROUP BY ALL
), boards AS (
  SELECT 'prolific_actors' AS board, title_count AS merit, * FROM careers
  WHERE part = 'actor' AND title_count >= 5
  UNION ALL SELECT 'prolific_directors', title_count, * FROM careers
  WHERE part = 'director' AND title_count >= 3
  UNION ALL SELECT 'top_rated_actors', round(avg_rating, 11), * FROM careers
  WHERE part = 'actor' AND title_count >= 10 AND avg_rating IS NOT NULL
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY merit DESC, nconst)::int AS place,
       nconst, person_name, title_count, avg_rating, total_votes
FROM boards QUALIFY place <= 10
"""

ORPHAN_KEY_AUDIT = f"""WITH {CATALOG_CTE},
links(relationship, child, field, parent) AS (VALUES
  ('ratings_title', 'ratings', 1, 'titles'), ('principals_title', 'principals', 1, 'titles'),
  ('principals_person', 'principals', 3, 'names')
), children AS (
  SELECT relationship, parent, c.line_seq, nullif(c.f[field], '') AS id, p.line_seq IS NULL AS lost
  FROM links LEFT JOIN fields c ON c.file_name = child
  LEFT JOIN firsts p ON p.file_name = parent AND p.f[1] = c.f[field]
)
SELECT relationship, count(line_seq) AS child_rows, count(DISTINCT id) AS child_keys,
       (SELECT count(*) FROM firsts WHERE file_name = parent) AS parent_keys,
       count(DISTINCT id) FILTER (lost) AS orphan_keys,
       count(line_seq) FILTER (lost) AS orphan_rows,
       1 - orphan_rows / nullif(child_rows, 0) AS score, score >= 0.95 AS passed,
       coalesce(list_sort(list(DISTINCT id) FILTER (lost AND id IS NOT NULL))[:10], [])
         AS sample_keys
FROM children GROUP BY relationship, parent
"""

DAILY_TITLES_CTE = f"""
WITH listed AS (
  SELECT {json_integer("r", ".id")} AS title_id, {date_key("day")} AS date_key,
         {hash_key("title_id")} AS title_key,
         CASE feed WHEN 'popular_movies' THEN 'movie' WHEN 'popular_tv' THEN 'tv'
                   ELSE coalesce({json_text("r", ".media_type")}, 'unknown') END AS media_type,
         coalesce(if(media_type = 'movie', {json_text("r", ".title")}, {json_text("r", ".name")}),
                  'Unknown') AS title,
         feed = 'trending' AS is_trending, (feed, response_seq, r_no) AS priority,
         coalesce({json_number("r", ".popularity")}, 0) AS popularity,
         coalesce({json_number("r", ".vote_average")}, 0) AS vote_average,
         coalesce({json_integer("r", ".vote_count")}, 0) AS vote_count,
         if(media_type = 'movie', {json_text("r", ".release_date")},
            {json_text("r", ".first_air_date")}) AS release_text, r AS record
  FROM {usable("popular_movies", "popular_tv", "trending")}, {json_items("doc", ".results", "r")}
  WHERE title_id IS NOT NULL
), winners AS (
  SELECT * EXCLUDE (priority) FROM listed
  QUALIFY row_number() OVER (PARTITION BY title_id, date_key ORDER BY priority) = 1
)"""

TITLE_DISCOVERY = f"""{DAILY_TITLES_CTE}
SELECT title_id, media_type, title, {parse_date("release_text")} AS released_on,
       popularity, vote_average, vote_count,
       rank() OVER (PARTITION BY media_type ORDER BY popularity DESC) AS popularity_rank
FROM (SELECT DISTINCT ON (media_type, title_id) * FROM listed ORDER BY date_key DESC, priority)
WHERE vote_average >= 7 AND vote_count >= 100
"""

TITLE_POPULARITY_SNAPSHOT = f"""{DAILY_TITLES_CTE}
SELECT * EXCLUDE (release_text, record),
       rank() OVER (PARTITION BY date_key ORDER BY popularity DESC) AS popularity_rank,
       if(is_trending, rank() OVER (PARTITION BY date_key, is_trending ORDER BY popularity DESC),
          NULL) AS trending_rank
FROM winners
"""

# Representative columns of each warehouse view, computed directly from the dump.
VIEW_COLUMNS = {
    "v_top_rated_movies": f"""WITH {CATALOG_CTE}
        SELECT primary_title, num_votes, weighted_rating
        FROM titles WHERE title_type = 'movie' AND num_votes >= 10000
        ORDER BY weighted_rating DESC, num_votes DESC, tconst LIMIT 250""",
    "v_genre_performance": f"""WITH {CATALOG_CTE}
        SELECT genre, count(*) AS title_count, sum(num_votes) AS total_votes,
               {rounded("avg(runtime_minutes)")} AS avg_runtime
        FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM titles)
        WHERE title_type = 'movie' AND num_votes IS NOT NULL GROUP BY ALL""",
    "v_prolific_actors": f"""WITH {CATALOG_CTE}
        SELECT person_name, birth_year, count(DISTINCT tconst) AS total_credits,
               sum(num_votes) AS total_votes
        FROM credits JOIN titles USING (tconst) JOIN people USING (nconst)
        WHERE category IN ('actor', 'actress') AND num_votes IS NOT NULL
        GROUP BY nconst, person_name, birth_year HAVING total_credits >= 10
        ORDER BY total_credits DESC, nconst LIMIT 100""",
    "v_movies_by_decade": f"""WITH {CATALOG_CTE}
        SELECT start_year // 10 * 10 AS decade, count(*) AS movie_count,
               {rounded("avg(num_votes)")} AS avg_votes
        FROM titles WHERE title_type = 'movie' AND num_votes IS NOT NULL AND start_year >= 1920
        GROUP BY ALL""",
}
