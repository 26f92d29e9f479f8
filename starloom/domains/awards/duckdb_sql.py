"""DuckDB reference SQL defining the expected results of the award queries."""

from starloom.domains.duckdb_dialect import (
    WHITESPACE_PATTERN,
    US_STATES,
    date_key,
    first_match,
    fiscal_year_of,
    normalized_hash_key,
    hash_key,
    json_number,
    json_text,
    listed,
    number,
    trimmed,
    usable,
    parse_date,
)

_TYPED = f"""
WITH RECURSIVE typed AS (
  SELECT *, {parse_date("start_date")} AS started, {fiscal_year_of("started")} AS fiscal_year,
         (month(started) + 2) % 12 // 3 + 1 AS fiscal_quarter,
         coalesce({trimmed("recipient_name")}, '') AS vendor,
         coalesce({trimmed("awarding_agency")}, '') AS agency,
         coalesce({trimmed("awarding_sub_agency")}, '') AS sub_agency
  FROM awards
), scoped AS (
  SELECT 'all' AS scope, * FROM typed
  UNION ALL SELECT fiscal_year::varchar, * FROM typed WHERE fiscal_year IS NOT NULL
)"""

PROCUREMENT_SPEND_RUN = f"""{_TYPED},
purchases AS (
  SELECT *, abs(award_amount - avg(award_amount) OVER ()) > 5 * stddev(award_amount) OVER () AS far
  FROM typed WHERE award_type IN ('A', 'B', 'C', 'D')
), scores AS (
  SELECT if(avg((award_id IS NULL)::int) > 0.01, 0.9, 1) AS drift,
         if(max(started) IS NULL, 0.5, greatest(0, 1 - (DATE '2025-07-01' - max(started)) / 730))
           AS fresh,
         (2 + count(award_amount) / count(*)) / 3 AS complete,
         count(DISTINCT (award_id, vendor, award_amount)) / count(*) AS single,
         1 - 0.15 * (coalesce(avg((award_amount < 0)::int) > 0.05, false)::int
                     + (count(award_amount) > 100 AND avg(far::int) > 0.01)::int) AS sane
  FROM purchases
), gates AS (
  SELECT g.* FROM scores, LATERAL (VALUES
    ('schema_drift', drift::double, 1, 0.15), ('freshness', fresh, 0.8, 0.15),
    ('completeness', complete, 0.9, 0.2), ('duplicates', single, 0.95, 0.15),
    ('value_sanity', sane, 0.85, 0.2), ('referential_integrity', 1, 0.95, 0.15)
  ) g(gate, score, threshold, weight)
)
SELECT gate, score, score >= threshold AS passed FROM gates
UNION ALL SELECT 'overall', sum(score * weight), NULL FROM gates
"""

_RECIPIENT_TYPES = {
    "Corporation": "llc|inc|corp|ltd|company",
    "Educational": "university|college|school",
    "Healthcare": "hospital|medical|health",
    "Government": "state of|county|city of|government",
    "Nonprofit": "foundation|nonprofit|association",
}
AWARDS_WAREHOUSE_LOAD = f"""{_TYPED},
firsts AS (
  SELECT *,
         min(row_seq) FILTER (awarding_agency IS NOT NULL)
           OVER (PARTITION BY awarding_agency, awarding_sub_agency) AS agency_seq,
         min(row_seq) FILTER (recipient_name IS NOT NULL)
           OVER (PARTITION BY recipient_name) AS recipient_seq,
         min(row_seq) OVER (PARTITION BY place_city, place_state, place_zip) AS place_seq,
         regexp_split_to_array({trimmed("awarding_agency")}, '{WHITESPACE_PATTERN}+') AS words
  FROM typed
)
SELECT row_number() OVER (ORDER BY row_seq) AS fact_id, award_id,
       if(agency_seq IS NULL, NULL, dense_rank() OVER (ORDER BY agency_seq)) AS agency_id,
       if(awarding_agency = '', 'UNK',
          upper(left(words[1], 1) || concat(left(words[2], 1), left(words[3], 1)))) AS agency_code,
       if(recipient_seq IS NULL, NULL, dense_rank() OVER (ORDER BY recipient_seq)) AS recipient_id,
       if(recipient_name IS NULL, NULL, {first_match("recipient_name", _RECIPIENT_TYPES, "Other")})
         AS recipient_type,
       dense_rank() OVER (ORDER BY place_seq) AS location_id, fiscal_year, award_amount
FROM firsts
"""

AWARDS_REPORT_REFRESH = f"""{_TYPED}
SELECT place_state, fiscal_year, count(*) AS award_count,
       sum(award_amount)::double AS total_spending, avg(award_amount) AS avg_award
FROM typed WHERE fiscal_year IS NOT NULL GROUP BY ALL
"""

AWARDS_INCREMENTAL_UPSERT = """
WITH daily AS (
  SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_seq, fetched_on))) AS content
  FROM awards WHERE award_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY award_id, fetched_on ORDER BY row_seq DESC) = 1
), changes AS (
  FROM daily
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY award_id ORDER BY fetched_on)
)
SELECT award_id, recipient_name, award_amount, total_outlays,
       min(fetched_on) OVER award AS first_loaded_on, fetched_on AS last_changed_on,
       count(*) OVER award AS versions
FROM changes WINDOW award AS (PARTITION BY award_id)
QUALIFY fetched_on = max(fetched_on) OVER award
"""

JSON_RECORDS_ETL_RUN = f"""
WITH pages AS (
  SELECT response_seq,
         CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
              WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]')
              WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results[*]')
              WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]')
              WHEN json_type(doc, '$.records') = 'ARRAY' THEN json_extract(doc, '$.records[*]')
              WHEN json_type(doc) = 'OBJECT' THEN [doc] END AS found
  FROM {usable("award_search")}
)
SELECT response_seq, n::int AS record_no,
       coalesce(nullif({json_text("r", ".generated_internal_id")}, ''),
                {json_text("r", '."Award ID"')}) AS award_id,
       {json_text("r", '."Recipient Name"')} AS recipient_name,
       {json_text("r", '."Award Type"')} AS award_type,
       {json_text("r", '."Place of Performance State"')} AS place_state,
       coalesce({json_number("r", '."Award Amount"')}, {number(json_text("r", '."Award Amount"'))})
         AS award_amount,
       {parse_date(json_text("r", '."Start Date"'))} AS start_date,
       {fiscal_year_of("start_date")} AS fiscal_year
FROM pages, unnest(found) WITH ORDINALITY AS items(r, n)
"""

SURROGATE_KEY_ASSIGNMENT = f"""{_TYPED}
SELECT row_seq, {normalized_hash_key("recipient_name", "recipient_uei")} AS recipient_key,
       'RCP_' || left(recipient_key, 12) AS prefixed_key,
       {hash_key("'recipient'", "recipient_name", "recipient_uei")} AS namespaced_key,
       {date_key("started")} AS date_key, true AS recipient_key_valid, false AS prefixed_key_valid
FROM typed
"""

AWARD_RECORD_DEDUPE = f"""{_TYPED}
SELECT min(row_seq) AS row_seq, award_id, vendor AS recipient_name, award_amount,
       left(md5(concat(award_id, vendor, award_amount)), 16) AS record_hash,
       count(*) AS copies, max(fetched_on) AS last_fetched_on
FROM typed GROUP BY award_id, vendor, award_amount
"""

SPEND_TRENDS = f"""{_TYPED},
grains AS (
  SELECT 'agency' AS grain, agency AS group_name, sub_agency AS sub_name, award_amount FROM typed
  UNION ALL SELECT 'year', fiscal_year::varchar, '', award_amount FROM typed
  UNION ALL SELECT 'quarter', fiscal_year::varchar, 'Q' || fiscal_quarter, award_amount FROM typed
), totals AS (
  SELECT grain, group_name, sub_name, coalesce(sum(award_amount), 0)::double AS total_spend,
         count(award_amount) AS award_count, avg(award_amount) AS avg_award
  FROM grains WHERE group_name IS NOT NULL GROUP BY ALL
)
SELECT *, if(grain = 'quarter', total_spend / nullif(lag(total_spend) OVER periods, 0) - 1, NULL)
            AS qoq_change
FROM totals WINDOW periods AS (PARTITION BY grain ORDER BY try_cast(group_name AS int), sub_name)
"""

VENDOR_CONCENTRATION = f"""{_TYPED},
vendors AS (
  SELECT scope, coalesce(sum(award_amount), 0) AS spend
  FROM scoped GROUP BY scope, vendor, recipient_uei
), shares AS (
  SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY scope), 0) AS part,
         row_number() OVER (PARTITION BY scope ORDER BY spend DESC) AS place
  FROM vendors
)
SELECT scope, sum(spend)::double AS total_spend,
       sum(part) FILTER (place <= 10) AS top_10_share,
       sum(part) FILTER (place <= 20) AS top_20_share, 10000 * sum(part * part) AS hhi,
       CASE WHEN hhi < 1500 THEN 'Unconcentrated' WHEN hhi < 2500 THEN 'Moderately Concentrated'
            ELSE 'Highly Concentrated' END AS concentration,
       count(*) AS total_vendors, count(*) FILTER (spend > 0) AS vendors_with_spend
FROM shares GROUP BY scope HAVING sum(spend) <> 0
"""

VENDOR_RANK_MOVERS = f"""{_TYPED},
vendors AS (
  SELECT fiscal_year, vendor, recipient_uei, coalesce(sum(award_amount), 0) AS spend
  FROM typed WHERE fiscal_year IS NOT NULL GROUP BY ALL
), ranks AS (
  SELECT *, dense_rank() OVER (ORDER BY fiscal_year DESC) AS age,
         rank() OVER (PARTITION BY fiscal_year ORDER BY spend DESC)
           + (count(*) OVER (PARTITION BY fiscal_year, spend) - 1) / 2 AS mean_rank
  FROM vendors
), moves AS (
  SELECT a.vendor AS recipient_name, a.recipient_uei, b.mean_rank AS prior_rank,
         a.mean_rank AS recent_rank, b.mean_rank - a.mean_rank AS rank_gain
  FROM ranks a JOIN ranks b
    ON a.vendor = b.vendor AND a.recipient_uei IS NOT DISTINCT FROM b.recipient_uei
  WHERE a.age = 1 AND b.age = 2
)
SELECT row_number() OVER (ORDER BY rank_gain DESC, recipient_name, recipient_uei)::int AS place, *
FROM moves QUALIFY place <= 5
"""

AWARD_AMOUNT_SUMMARY = f"""{_TYPED}
SELECT scope, count(*) AS total_awards, coalesce(sum(award_amount), 0)::double AS total_spend,
       avg(x) AS avg_award, stddev(x) AS std_award, min(x) AS min_award, max(x) AS max_award,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
       count(DISTINCT (vendor, recipient_uei)) AS unique_vendors,
       count(DISTINCT (agency, sub_agency)) AS unique_agencies
FROM (SELECT *, award_amount::double AS x FROM scoped) GROUP BY scope
"""

AGENCY_SPENDING_GROWTH = f"""{_TYPED},
years AS (
  SELECT awarding_agency, awarding_sub_agency, fiscal_year,
         coalesce(sum(award_amount), 0)::double AS total_obligated,
         coalesce(sum(total_outlays), 0)::double AS total_outlays,
         count(award_amount) AS award_count, avg(award_amount) AS avg_award
  FROM typed WHERE awarding_agency IS NOT NULL AND started IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * (total_obligated / nullif(lag(total_obligated) OVER pair, 0) - 1) AS yoy_growth
FROM years WINDOW pair AS (PARTITION BY awarding_agency, awarding_sub_agency ORDER BY fiscal_year)
"""

AGENCY_SPENDING_UPKEEP = f"""{_TYPED},
latest AS (
  SELECT DISTINCT ON (award_id) * FROM typed WHERE award_id IS NOT NULL
  ORDER BY fetched_on DESC, row_seq DESC
), years AS (
  SELECT awarding_agency, awarding_sub_agency, fiscal_year,
         coalesce(sum(award_amount), 0)::double AS total_obligated,
         coalesce(sum(total_outlays), 0)::double AS total_outlays,
         count(award_amount) AS award_count, avg(award_amount) AS avg_award,
         count(DISTINCT recipient_name) AS recipient_count
  FROM latest WHERE awarding_agency IS NOT NULL AND started IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * (total_obligated / nullif(lag(total_obligated) OVER pair, 0) - 1) AS yoy_growth
FROM years WINDOW pair AS (PARTITION BY awarding_agency, awarding_sub_agency ORDER BY fiscal_year)
"""

AWARD_AMOUNT_UPKEEP = f"""{_TYPED},
latest AS (
  SELECT DISTINCT ON (award_id) row_seq FROM awards WHERE award_id IS NOT NULL
  ORDER BY fetched_on DESC, row_seq DESC
), counted AS (
  SELECT scope, award_amount, award_amount::double AS amount
  FROM scoped JOIN latest USING (row_seq) WHERE award_amount IS NOT NULL
)
SELECT scope, count(*) AS award_count, sum(award_amount)::double AS total_amount,
       avg(award_amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
       quantile_cont(amount, 0.25) AS p25_amount, median(amount) AS median_amount,
       quantile_cont(amount, 0.75) AS p75_amount, quantile_cont(amount, 0.99) AS p99_amount
FROM counted GROUP BY scope
"""

AWARD_PROGRAM_RUN = """
WITH daily AS (
  SELECT DISTINCT ON (award_id, fetched_on) * FROM awards WHERE award_id IS NOT NULL
  ORDER BY row_seq DESC
), steps AS (
  SELECT award_id,
         award_amount - lag(award_amount) OVER (PARTITION BY award_id ORDER BY fetched_on) AS step
  FROM daily WHERE award_amount IS NOT NULL QUALIFY step <> 0
), modified AS (
  SELECT award_id, count(*) FILTER (step > 0) AS ups, count(*) FILTER (step < 0) AS downs,
         sum(step) AS net
  FROM steps GROUP BY award_id
), latest AS (
  SELECT DISTINCT ON (award_id) *, award_amount IS NOT NULL AND total_outlays IS NOT NULL AS paired
  FROM daily ORDER BY fetched_on DESC
)
SELECT cfda_number, count(*) AS award_count, count(DISTINCT recipient_name) AS recipient_count,
       coalesce(sum(award_amount), 0)::double AS total_obligated,
       coalesce(sum(total_outlays), 0)::double AS total_outlays,
       100 * sum(total_outlays) FILTER (paired)::double
           / nullif(greatest(sum(award_amount) FILTER (paired), 0), 0) AS outlay_pct,
       count(net) AS modified_awards, coalesce(sum(ups), 0)::bigint AS increases,
       coalesce(sum(downs), 0)::bigint AS decreases,
       coalesce(sum(net), 0)::double AS net_modification
FROM latest LEFT JOIN modified USING (award_id) GROUP BY cfda_number
"""

RECIPIENT_RANKINGS = """
SELECT recipient_name, coalesce(sum(award_amount), 0)::double AS total_awards,
       coalesce(sum(total_outlays), 0)::double AS total_outlays,
       count(award_amount) AS award_count, avg(award_amount) AS avg_award,
       dense_rank() OVER (ORDER BY coalesce(sum(award_amount), 0) DESC) AS spend_rank
FROM awards WHERE recipient_name IS NOT NULL GROUP BY recipient_name
"""

AWARD_SPEND_MIX = f"""
WITH coded AS (
  SELECT 'state' AS breakdown, place_state AS code, NULL AS label, award_amount
  FROM awards WHERE place_state IN {listed([*US_STATES, "PR", "VI", "GU"])}
  UNION ALL
  SELECT 'type', award_type,
         if(award_type IN ('A', 'B', 'C', 'D'), 'Contract', 'Financial Assistance'), award_amount
  FROM awards
  UNION ALL
  SELECT 'sector', left(naics_code, 2),
         CASE left(naics_code, 2)
           WHEN '23' THEN 'Construction' WHEN '33' THEN 'Manufacturing'
           WHEN '48' THEN 'Transportation' WHEN '51' THEN 'Information'
           WHEN '52' THEN 'Finance/Insurance' WHEN '54' THEN 'Professional Services'
           WHEN '56' THEN 'Administrative Services' WHEN '61' THEN 'Educational Services'
           WHEN '62' THEN 'Health Care' WHEN '72' THEN 'Accommodation/Food' ELSE 'Other' END,
         award_amount
  FROM awards
)
SELECT breakdown, code, label, coalesce(sum(award_amount), 0)::double AS total_amount,
       count(award_amount) AS award_count, avg(award_amount) AS avg_amount,
       100 * total_amount / nullif(sum(sum(award_amount)) OVER (PARTITION BY breakdown), 0)
         AS pct_of_total
FROM coded WHERE code IS NOT NULL GROUP BY breakdown, code, label
"""

RECIPIENT_IDENTITY_GROUPS = f"""{_TYPED},
pairs AS (SELECT DISTINCT lower(vendor) AS name, recipient_uei FROM typed WHERE vendor <> ''),
links AS (
  SELECT DISTINCT a.name, b.name AS other
  FROM pairs a JOIN pairs b ON a.recipient_uei = b.recipient_uei AND a.recipient_uei <> ''
), reach(name, origin) AS (
  SELECT name, name FROM pairs
  UNION SELECT other, origin FROM reach JOIN links USING (name) WHERE origin < other
), members AS (SELECT name AS recipient, min(origin) AS group_name FROM reach GROUP BY name),
totals AS (
  SELECT group_name, count(DISTINCT recipient) AS group_size, count(*) AS group_awards,
         coalesce(sum(award_amount), 0)::double AS group_total
  FROM members JOIN typed ON recipient = lower(vendor) GROUP BY group_name
)
SELECT * FROM members JOIN totals USING (group_name)
"""

AWARD_TYPE_MIX = f"""
SELECT code AS award_type,
       CASE code WHEN 'A' THEN 'BPA Call' WHEN 'B' THEN 'Purchase Order'
         WHEN 'C' THEN 'Delivery Order' WHEN 'D' THEN 'Definitive Contract'
         WHEN '02' THEN 'Block Grant' WHEN '03' THEN 'Formula Grant' WHEN '04' THEN 'Project Grant'
         WHEN '05' THEN 'Cooperative Agreement' WHEN '06' THEN 'Direct Payment'
         WHEN '07' THEN 'Direct Loan' WHEN '08' THEN 'Guaranteed Loan' WHEN '09' THEN 'Insurance'
         WHEN '10' THEN 'Direct Payment with Unrestricted Use'
         WHEN '11' THEN 'Other Financial Assistance' ELSE 'Unknown' END AS type_name,
       total_amount, award_count, avg_amount, pct_of_total
FROM ({AWARD_SPEND_MIX}) WHERE breakdown = 'type'
"""

# Representative columns of each warehouse view, computed directly from the extract.
VIEW_COLUMNS = {
    "v_award_facts": f"""{_TYPED}
        SELECT awarding_agency, awarding_sub_agency, recipient_name, place_city, fiscal_year,
               award_amount, description
        FROM typed
        WHERE awarding_agency IS NOT NULL AND recipient_name IS NOT NULL AND started IS NOT NULL""",
    "v_state_spending": AWARDS_REPORT_REFRESH,
    "v_top_recipients": """
        SELECT recipient_name, sum(award_amount) AS total_awards, count(*) AS award_count,
               avg(award_amount) AS avg_award
        FROM awards WHERE recipient_name IS NOT NULL GROUP BY ALL""",
}
