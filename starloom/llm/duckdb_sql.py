"""DuckDB reference SQL for the corpus queries, using direct comparison of word sequences."""

from string import ascii_lowercase, ascii_uppercase

_BLANK_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
patterns AS (
    SELECT item, least(len(words), 10) AS width, unnest(list_transform(
        range(1, len(words) - least(len(words), 10) + 2),
        lambda at_word: array_to_string(words[at_word:at_word + 9], ' '))) AS passage
    FROM items WHERE len(words) > 0),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda at_word: array_to_string(words[at_word:at_word + width - 1], ' '))) AS passage
    FROM texts, (SELECT DISTINCT width FROM patterns)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM windows JOIN patterns USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, {_BLANK_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
        unnest(list_transform(range(1, len(words) - 18),
            lambda at_word: array_to_string(words[at_word:at_word + 19], ' '))) AS passage
    FROM texts),
judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM places),
covered AS (
    SELECT doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
totals AS (SELECT lang, sum(len(words))::bigint AS n FROM pieces GROUP BY lang),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces),
frequent AS (
    SELECT lang, words[start:stop] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(start, least(start + 4, len(words)) + 1)) AS stop FROM starts)
    GROUP BY 1, 2 HAVING count(*) >= 100),
cuts AS (
    SELECT whole.lang, whole.words, k, whole.f AS a, head.f AS l, rest.f AS r, n,
           (1000::hugeint * whole.f * n // (head.f::hugeint * rest.f))::bigint AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    JOIN totals ON totals.lang = whole.lang),
scored AS (
    SELECT DISTINCT ON (lang, words) *, array_to_string(words, ' ') AS phrase
    FROM cuts ORDER BY score, k)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = scored.lang AND len(longer.words) > len(scored.words) AND longer.f >= a
      AND contains(' ' || array_to_string(longer.words, ' ') || ' ', ' ' || phrase || ' '))
QUALIFY rank <= 2000"""

BENCHMARK_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents) GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf)::bigint AS terms FROM postings),
norms AS (
    SELECT doc_id, 75 + 25 * sum(tf)::bigint * docs // terms AS m
    FROM postings, corpus GROUP BY doc_id, docs, terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint AS w
    FROM postings, corpus GROUP BY term, docs),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::bigint AS score
    FROM (SELECT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::int AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
