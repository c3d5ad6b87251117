"""DuckDB SQL stating the results of the queries that have an exact answer.

Each constant is a complete statement over the input tables registered as views
under their own names (raw_branches, raw_reviews, place_details, lexicon, banks,
cities, ...). The statements share the cleaning and staging chain as common table
expressions, written independently of the Spark code so that the two can be
compared row by row. ``ALL`` maps query names to their statements.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2025-06-04 00:00:00'"

# Outer white space as Python's str.strip() sees it.
_WS = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
_REL = r"^(a|an|[0-9]+)\s+([a-z]+)"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _iso(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{_ISO}') THEN try_cast({expr} AS TIMESTAMP) END)"


CLEAN_CTES = f"""
latest_fetch AS (
  SELECT url,
         CASE WHEN error IS NULL THEN address END AS enriched_address,
         CASE WHEN error IS NULL THEN phone END AS phone
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn
        FROM place_details WHERE url IS NOT NULL)
  WHERE rn = 1
),
enriched AS (
  SELECT b.seq, b.bank_name, b.branch_name, b.branch_url, b.address AS original_address,
         f.enriched_address, f.phone, b.rating, b.review_count
  FROM raw_branches b LEFT JOIN latest_fetch f ON b.branch_url = f.url
),
address_map AS (
  SELECT branch_url AS url, value AS address
  FROM (SELECT branch_url,
               CASE WHEN enriched_address IS NULL OR enriched_address = '' THEN original_address
                    ELSE enriched_address END AS value,
               row_number() OVER (PARTITION BY branch_url ORDER BY seq DESC) AS rn
        FROM enriched WHERE branch_url IS NOT NULL)
  WHERE rn = 1
),
valid AS (
  SELECT * FROM raw_reviews
  WHERE review_text IS NOT NULL AND length(regexp_replace(review_text, '[^a-zA-Z]', '', 'g')) >= 3
),
updated AS (
  SELECT v.seq, v.bank_name, v.branch_name,
         CASE WHEN m.address IS NOT NULL AND m.address <> '' THEN m.address ELSE v.branch_address END
           AS branch_address,
         v.branch_url, v.reviewer_name, v.rating, v.review_text, v.review_date, v.helpful_count,
         v.response_from_owner, v.scraped_at,
         (CASE WHEN m.address IS NOT NULL AND m.address <> '' THEN m.address ELSE v.branch_address END)
           IS DISTINCT FROM v.branch_address AS address_changed
  FROM valid v LEFT JOIN address_map m ON v.branch_url = m.url
),
parts AS (
  SELECT u.*, {_iso('u.scraped_at')} AS _base, {_strip('lower(u.review_date)')} AS _t
  FROM updated u
),
parts2 AS (
  SELECT *, regexp_matches(_t, '{_REL}') AS _m,
         regexp_extract(_t, '{_REL}', 1) AS _g1, regexp_extract(_t, '{_REL}', 2) AS _g2
  FROM parts
),
parts3 AS (
  SELECT *,
         CASE WHEN NOT _m THEN NULL WHEN _g1 IN ('a', 'an') THEN 1 ELSE try_cast(_g1 AS BIGINT) END AS _n,
         CASE WHEN NOT _m THEN NULL
              WHEN contains(_g2, 'year') THEN 'year' WHEN contains(_g2, 'month') THEN 'month'
              WHEN contains(_g2, 'week') THEN 'week' WHEN contains(_g2, 'day') THEN 'day'
              WHEN contains(_g2, 'hour') THEN 'hour' WHEN contains(_g2, 'minute') THEN 'minute' END AS _unit
  FROM parts2
),
dated AS (
  SELECT *,
    CASE WHEN _base IS NULL THEN NULL
         WHEN _t IS NULL OR _t IN ('', 'today', 'now') THEN CAST(_base AS DATE)
         WHEN _t = 'yesterday' THEN CAST(_base AS DATE) - 1
         WHEN _unit IS NULL THEN CAST(_base AS DATE)
         WHEN _n / CASE _unit WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'week' THEN 52.1 WHEN 'day' THEN 365.2
              WHEN 'hour' THEN 8765.8 ELSE 525949.2 END >= 9999 THEN NULL
         WHEN _unit = 'year' THEN CAST(CAST(_base AS DATE) - to_months(CAST(_n * 12 AS INTEGER)) AS DATE)
         WHEN _unit = 'month' THEN CAST(CAST(_base AS DATE) - to_months(CAST(_n AS INTEGER)) AS DATE)
         WHEN _unit = 'week' THEN CAST(_base AS DATE) - CAST(_n * 7 AS INTEGER)
         WHEN _unit = 'day' THEN CAST(_base AS DATE) - CAST(_n AS INTEGER)
         WHEN _unit = 'hour' THEN CAST(_base - to_hours(CAST(_n AS BIGINT)) AS DATE)
         WHEN _unit = 'minute' THEN CAST(_base - to_minutes(CAST(_n AS BIGINT)) AS DATE)
    END AS _stepped,
    CASE WHEN _stepped >= DATE '0001-01-01' THEN _stepped END AS review_date_normalized
  FROM parts3
),
cleaned AS (
  SELECT seq, bank_name, branch_name, branch_address, branch_url, reviewer_name, rating, review_text,
         review_date, helpful_count, response_from_owner, scraped_at, review_date_normalized,
         CAST(year(review_date_normalized) AS INTEGER) AS review_year,
         CAST(month(review_date_normalized) AS INTEGER) AS review_month
  FROM dated
),
stg_branches AS (
  SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS id, bank_name, branch_name, branch_url,
         coalesce(enriched_address, '') AS address,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         CAST(coalesce(review_count, 0) AS INTEGER) AS review_count, {RUN_TS} AS loaded_at
  FROM enriched
),
stg_reviews AS (
  SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS id, bank_name, branch_name,
         coalesce(branch_address, '') AS branch_address, branch_url,
         coalesce(reviewer_name, 'Anonymous') AS reviewer_name,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         coalesce(review_text, '') AS review_text, review_date,
         {_iso('scraped_at')} AS scraped_at, review_date_normalized,
         CAST(coalesce(review_year, 0) AS INTEGER) AS review_year,
         CAST(coalesce(review_month, 0) AS INTEGER) AS review_month, {RUN_TS} AS loaded_at
  FROM cleaned
),
branch_stats AS (
  SELECT bank_name, branch_name, branch_url, count(*) AS actual_review_count,
         avg(CAST(rating AS DECIMAL(20, 6))) AS avg_review,
         min(review_date_normalized) AS first_review_date, max(review_date_normalized) AS last_review_date
  FROM stg_reviews WHERE branch_url IS NOT NULL
  GROUP BY bank_name, branch_name, branch_url
),
listings AS (
  SELECT DISTINCT bank_name, branch_name, branch_url, address, rating AS listed_rating,
         review_count AS listed_review_count
  FROM stg_branches
),
dim_branch AS (
  SELECT CAST(row_number() OVER (ORDER BY l.bank_name, l.branch_name, l.branch_url NULLS LAST,
                                 l.address NULLS LAST, l.listed_rating NULLS LAST,
                                 l.listed_review_count NULLS LAST) AS BIGINT) AS branch_id,
         l.bank_name, l.branch_name, l.branch_url, l.address,
         {{CITY}} AS city,
         nullif(regexp_extract(l.address, '([0-9]{{5}})', 1), '') AS postal_code,
         l.listed_rating, l.listed_review_count,
         CAST(coalesce(s.actual_review_count, 0) AS BIGINT) AS actual_review_count,
         CAST(round(coalesce(s.avg_review, CAST(l.listed_rating AS DECIMAL(20, 6))), 2) AS DOUBLE)
           AS avg_review_rating,
         s.first_review_date, s.last_review_date, {RUN_TS} AS created_at, {RUN_TS} AS updated_at
  FROM listings l LEFT JOIN branch_stats s
    ON l.bank_name = s.bank_name AND l.branch_name = s.branch_name AND l.branch_url = s.branch_url
),
dim_bank AS (
  SELECT CAST(row_number() OVER (ORDER BY b.bank_name) AS BIGINT) AS bank_id, b.bank_name,
         b.total_branches, b.unique_locations,
         CAST(round(b.avg_branch, 2) AS DOUBLE) AS avg_branch_rating,
         CAST(coalesce(r.total_reviews, 0) AS BIGINT) AS total_reviews,
         coalesce(CAST(round(r.avg_review, 2) AS DOUBLE), 0.0) AS avg_review_rating,
         CAST(coalesce(r.unique_reviewers, 0) AS BIGINT) AS unique_reviewers,
         {RUN_TS} AS created_at, {RUN_TS} AS updated_at
  FROM (SELECT bank_name, count(DISTINCT branch_name) AS total_branches,
               count(DISTINCT branch_url) AS unique_locations,
               avg(CAST(rating AS DECIMAL(20, 6))) AS avg_branch
        FROM stg_branches GROUP BY bank_name) b
  LEFT JOIN (SELECT bank_name, count(*) AS total_reviews, avg(CAST(rating AS DECIMAL(20, 6))) AS avg_review,
                    count(DISTINCT reviewer_name) AS unique_reviewers
             FROM stg_reviews GROUP BY bank_name) r
    ON b.bank_name = r.bank_name
)
"""


def _city(expr: str) -> str:
    low = f"lower({expr})"
    rules = [
        (["casablanca"], "Casablanca"), (["rabat"], "Rabat"), (["marrakech", "marrakesh"], "Marrakech"),
        (["fes", "fès", "fez"], "Fès"), (["tanger", "tangier"], "Tanger"), (["agadir"], "Agadir"),
        (["meknes", "meknès"], "Meknès"), (["oujda"], "Oujda"),
    ]
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({low}, '{p}')" for p in pats) + f" THEN '{city}'" for pats, city in rules
    )
    return f"(CASE {whens} ELSE 'Other' END)"


_CTES = CLEAN_CTES.replace("{CITY}", _city("l.address"))


def _with(body: str) -> str:
    return f"WITH {_CTES}\n{body}"


_RAW_COLS = (
    "seq, bank_name, branch_name, branch_address, branch_url, reviewer_name, rating, review_text, "
    "review_date, helpful_count, response_from_owner, scraped_at"
)

ENRICH_BRANCHES_SQL = _with(
    "SELECT seq, bank_name, branch_name, branch_url, original_address, enriched_address, phone, rating, "
    "review_count FROM enriched"
)
BUILD_ADDRESS_MAP_SQL = _with("SELECT url, address FROM address_map")
VALID_REVIEW_TEXT_SQL = _with(f"SELECT {_RAW_COLS} FROM valid")
UPDATE_ADDRESSES_SQL = _with(f"SELECT {_RAW_COLS}, address_changed FROM updated")
NORMALIZE_REVIEW_DATES_SQL = _with(
    "SELECT seq, review_date, scraped_at, review_date_normalized, review_year, review_month FROM cleaned"
)
CLEAN_REVIEWS_SQL = _with("SELECT * FROM cleaned")
STAGE_BRANCHES_SQL = _with("SELECT * FROM stg_branches")
STAGE_REVIEWS_SQL = _with("SELECT * FROM stg_reviews")
DIM_BANK_SQL = _with("SELECT * FROM dim_bank")
DIM_BRANCH_SQL = _with("SELECT * FROM dim_branch")

CLASSIFY_CITY_SQL = f"SELECT seq, address, {_city('address')} AS city FROM raw_branches"
POSTAL_CODE_SQL = "SELECT seq, address, nullif(regexp_extract(address, '([0-9]{5})', 1), '') AS postal_code FROM raw_branches"

SEARCH_TARGETS_SQL = """
SELECT b.bank_name, c.city, b.bank_name || ' ' || c.city || ' Morocco' AS query,
       'https://www.google.com/maps/search/' || b.bank_name || ' ' || c.city || ' Morocco' AS search_url
FROM banks b CROSS JOIN cities c
"""

DEDUP_BRANCHES_SQL = """
SELECT seq, bank_name, branch_name, branch_url, address, rating, review_count
FROM (SELECT *, row_number() OVER (PARTITION BY bank_name, branch_url ORDER BY seq) AS rn FROM raw_branches)
WHERE rn = 1
"""

DEDUP_REVIEWS_SQL = f"""
SELECT {_RAW_COLS}
FROM (SELECT *, row_number() OVER (
        PARTITION BY bank_name, branch_url, reviewer_name, CASE WHEN isnan(rating) THEN 'NaN' ELSE CAST(rating AS VARCHAR) END,
                     substring(review_text, 1, 50), review_date
        ORDER BY seq) AS rn
      FROM raw_reviews)
WHERE rn = 1
"""

COLLECTION_SUMMARY_SQL = """
WITH b AS (SELECT bank_name, count(*) AS n FROM raw_branches GROUP BY bank_name),
     r AS (SELECT bank_name, count(*) AS n FROM raw_reviews GROUP BY bank_name)
SELECT coalesce(b.bank_name, r.bank_name) AS bank_name, CAST(coalesce(b.n, 0) AS BIGINT) AS branches,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews
FROM b FULL OUTER JOIN r ON b.bank_name = r.bank_name
UNION ALL
SELECT NULL, (SELECT count(*) FROM raw_branches), (SELECT count(*) FROM raw_reviews)
"""

CLEANING_SUMMARY_SQL = _with("""
SELECT count(*) AS total_reviews, count(DISTINCT bank_name) AS unique_banks,
       count(DISTINCT branch_name) AS unique_branches,
       avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating
FROM cleaned
""")
REVIEWS_BY_YEAR_SQL = _with(
    "SELECT review_year, count(*) AS n FROM cleaned WHERE review_year IS NOT NULL GROUP BY review_year "
    "ORDER BY n DESC, review_year"
)
REVIEWS_BY_RATING_SQL = _with(
    "SELECT rating, count(*) AS n FROM cleaned WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY rating "
    "ORDER BY n DESC, rating"
)
CLEANING_AUDIT_SQL = _with("""
SELECT i.rows_in, k.rows_kept, i.rows_in - k.rows_kept AS rows_removed,
       CASE WHEN i.rows_in > 0 THEN CAST(round(CAST(i.rows_in - k.rows_kept AS DECIMAL(38, 6)) * 100
                                              / i.rows_in, 2) AS DOUBLE) END AS percent_removed,
       k.addresses_changed
FROM (SELECT count(*) AS rows_in FROM raw_reviews) i,
     (SELECT count(*) AS rows_kept, count(*) FILTER (WHERE address_changed) AS addresses_changed FROM updated) k
""")
LOAD_VERIFICATION_SQL = _with("""
SELECT 'stg_branches' AS table_name, (SELECT count(*) FROM stg_branches) AS row_count,
       (SELECT list(id ORDER BY id) FROM (SELECT id FROM stg_branches ORDER BY id LIMIT 5)) AS sample_ids,
       CAST(NULL AS INTEGER[]) AS sample_text_length
UNION ALL
SELECT 'stg_reviews', (SELECT count(*) FROM stg_reviews),
       (SELECT list(id ORDER BY id) FROM (SELECT id FROM stg_reviews ORDER BY id LIMIT 5)),
       (SELECT list(CAST(length(review_text) AS INTEGER) ORDER BY id)
        FROM (SELECT id, review_text FROM stg_reviews ORDER BY id LIMIT 5))
""")
CHECK_CONSTRAINTS_SQL = _with("""
SELECT 'stg_branches' AS table_name, rule, violations FROM (
  SELECT 'id_unique' AS rule, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_branches
                               WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM stg_branches
  UNION ALL SELECT 'bank_name_not_null', count(*) FILTER (WHERE bank_name IS NULL) FROM stg_branches
  UNION ALL SELECT 'branch_name_not_null', count(*) FILTER (WHERE branch_name IS NULL) FROM stg_branches
  UNION ALL SELECT 'bank_name_length', count(*) FILTER (WHERE length(bank_name) > 255) FROM stg_branches
  UNION ALL SELECT 'branch_name_length', count(*) FILTER (WHERE length(branch_name) > 255) FROM stg_branches)
UNION ALL
SELECT 'stg_reviews', rule, violations FROM (
  SELECT 'id_unique' AS rule, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_reviews
                               WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM stg_reviews
  UNION ALL SELECT 'bank_name_not_null', count(*) FILTER (WHERE bank_name IS NULL) FROM stg_reviews
  UNION ALL SELECT 'branch_name_not_null', count(*) FILTER (WHERE branch_name IS NULL) FROM stg_reviews
  UNION ALL SELECT 'bank_name_length', count(*) FILTER (WHERE length(bank_name) > 255) FROM stg_reviews
  UNION ALL SELECT 'branch_name_length', count(*) FILTER (WHERE length(branch_name) > 255) FROM stg_reviews
  UNION ALL SELECT 'reviewer_name_length', count(*) FILTER (WHERE length(reviewer_name) > 255) FROM stg_reviews
  UNION ALL SELECT 'review_date_length', count(*) FILTER (WHERE length(review_date) > 100) FROM stg_reviews)
""")

VALIDATE_RAW_REVIEWS_SQL = f"""
SELECT seq, reasons FROM (
  SELECT seq, list_filter([
    CASE WHEN bank_name IS NULL THEN 'bank_name_null' END,
    CASE WHEN branch_name IS NULL THEN 'branch_name_null' END,
    CASE WHEN length(bank_name) > 255 THEN 'bank_name_length' END,
    CASE WHEN length(branch_name) > 255 THEN 'branch_name_length' END,
    CASE WHEN length(reviewer_name) > 255 THEN 'reviewer_name_length' END,
    CASE WHEN length(review_date) > 100 THEN 'review_date_length' END,
    CASE WHEN scraped_at IS NOT NULL AND {_iso('scraped_at')} IS NULL THEN 'scraped_at_unparsable' END,
    CASE WHEN rating IS NOT NULL AND NOT isnan(rating) AND (rating < 0 OR rating > 5) THEN 'rating_out_of_range' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_reviews)
WHERE len(reasons) > 0
"""

UNPARSED_REVIEW_DATES_SQL = _with("""
SELECT _t AS date_text, count(*) AS n, min(seq) AS example_seq
FROM parts3
WHERE _t IS NOT NULL AND _t NOT IN ('', 'today', 'now', 'yesterday') AND _unit IS NULL
GROUP BY _t
""")

CROSS_BRANCH_DUPLICATES_SQL = _with(f"""
SELECT text_key, count(*) AS occurrences, count(DISTINCT branch_url) AS branches,
       count(DISTINCT bank_name) AS banks, min(id) AS first_review_id
FROM (SELECT regexp_replace({_strip('review_text')}, '{_WS}+', ' ', 'g') AS text_key, branch_url, bank_name, id
      FROM stg_reviews)
WHERE length(text_key) >= 30
GROUP BY text_key
HAVING count(DISTINCT branch_url) >= 2
""")

ORPHAN_REVIEWS_SQL = _with("""
SELECT bank_name, reason, count(*) AS orphans, min(id) AS example_review_id
FROM (SELECT r.id, r.bank_name,
             CASE WHEN NOT EXISTS (SELECT 1 FROM dim_bank b WHERE b.bank_name = r.bank_name) THEN 'no_bank'
                  WHEN NOT EXISTS (SELECT 1 FROM dim_branch d WHERE d.bank_name = r.bank_name
                                   AND d.branch_name = r.branch_name AND d.branch_url = r.branch_url)
                  THEN 'no_branch' END AS reason
      FROM stg_reviews r)
WHERE reason IS NOT NULL
GROUP BY bank_name, reason
""")

BRANCH_KEY_CONFLICTS_SQL = _with("""
SELECT d.bank_name, d.branch_name, d.branch_url, d.dim_rows, coalesce(r.reviews, 0) AS reviews,
       coalesce(r.reviews, 0) * (d.dim_rows - 1) AS extra_fact_rows
FROM (SELECT bank_name, branch_name, branch_url, count(*) AS dim_rows FROM dim_branch
      WHERE branch_url IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) d
LEFT JOIN (SELECT bank_name, branch_name, branch_url, count(*) AS reviews FROM stg_reviews
           WHERE branch_url IS NOT NULL GROUP BY ALL) r
  ON d.bank_name = r.bank_name AND d.branch_name = r.branch_name AND d.branch_url = r.branch_url
""")

BRANCH_LEADERBOARD_SQL = _with("""
SELECT bank_name, branch_url, branch_name, reviews, avg_rating,
       CAST(rank() OVER (PARTITION BY bank_name ORDER BY avg_rating DESC) AS INTEGER) AS rank_in_bank
FROM (SELECT bank_name, branch_url, min(branch_name COLLATE "binary") AS branch_name, count(*) AS reviews,
             count(rating) AS rated, CAST(round(avg(CAST(rating AS DECIMAL(20, 6))), 6) AS DOUBLE) AS avg_rating
      FROM stg_reviews WHERE branch_url IS NOT NULL GROUP BY bank_name, branch_url)
WHERE reviews >= 20 AND rated > 0
""")

LISTED_VS_ACTUAL_RATING_SQL = _with("""
SELECT branch_id, bank_name, branch_name, listed_rating, avg_review_rating, actual_review_count,
       CAST(round(CAST(avg_review_rating AS DECIMAL(20, 6)) - CAST(listed_rating AS DECIMAL(20, 6)), 2) AS DOUBLE)
         AS gap,
       abs(round(CAST(avg_review_rating AS DECIMAL(20, 6)) - CAST(listed_rating AS DECIMAL(20, 6)), 2)) >= 1.0
         AS flagged
FROM dim_branch
WHERE actual_review_count >= 10 AND listed_rating IS NOT NULL
""")

REPEAT_REVIEWERS_SQL = _with(f"""
SELECT reviewer, count(*) AS reviews, count(DISTINCT branch_url) AS branches, count(DISTINCT bank_name) AS banks,
       avg(rating) AS avg_rating, min(review_date_normalized) AS first_date, max(review_date_normalized) AS last_date
FROM (SELECT {_strip('reviewer_name')} AS reviewer, * FROM stg_reviews)
WHERE reviewer IS NOT NULL AND reviewer NOT IN ('', 'Anonymous', 'More')
GROUP BY reviewer
HAVING count(DISTINCT branch_url) >= 2
""")

REVIEWER_BURSTS_SQL = _with(f"""
SELECT reviewer, week_start, count(*) AS reviews, count(DISTINCT branch_url) AS branches,
       count(DISTINCT bank_name) AS banks
FROM (SELECT {_strip('reviewer_name')} AS reviewer, CAST(date_trunc('week', review_date_normalized) AS DATE)
             AS week_start, * FROM stg_reviews)
WHERE reviewer IS NOT NULL AND reviewer NOT IN ('', 'Anonymous', 'More') AND week_start IS NOT NULL
GROUP BY reviewer, week_start
HAVING count(DISTINCT branch_url) >= 2
""")

BRANCH_RATING_TREND_SQL = _with("""
SELECT bank_name, branch_url, year_month, reviews, CAST(round(a, 6) AS DOUBLE) AS avg_rating,
       CAST(round(p, 6) AS DOUBLE) AS prev_avg_rating, CAST(round(a - p, 6) AS DOUBLE) AS rating_change
FROM (SELECT *, lag(a) OVER (PARTITION BY bank_name, branch_url ORDER BY year_month) AS p
      FROM (SELECT bank_name, branch_url, strftime(review_date_normalized, '%Y-%m') AS year_month,
                   count(*) AS reviews, avg(CAST(rating AS DECIMAL(20, 6))) AS a
            FROM stg_reviews WHERE branch_url IS NOT NULL AND review_date_normalized IS NOT NULL
            GROUP BY ALL))
""")

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date_actual,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, rpad(monthname(d), 9, ' ') AS month_name,
       strftime(d, '%b') AS month_short, rpad(dayname(d), 9, ' ') AS day_name, strftime(d, '%a') AS day_short,
       dayofweek(d) IN (0, 6) AS is_weekend,
       CASE WHEN month(d) IN (1, 2) THEN 'Q1' WHEN month(d) IN (3, 4, 5) THEN 'Q2'
            WHEN month(d) IN (6, 7, 8) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter,
       strftime(d, '%Y-%m') AS year_month, CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter
FROM (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2026-06-04', INTERVAL 1 DAY)) AS d)
"""

STREAM_BANK_COUNTS_SQL = """
SELECT bank_name, count(*) AS valid_reviews, avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating
FROM raw_reviews
WHERE review_text IS NOT NULL AND length(regexp_replace(review_text, '[^a-zA-Z]', '', 'g')) >= 3
GROUP BY bank_name
"""

STREAM_WEEKLY_WINDOWS_SQL = f"""
SELECT bank_name, window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS reviews,
       avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating
FROM (SELECT bank_name, rating,
             TIMESTAMP '2024-01-01 00:00:00'
               + to_days(CAST(floor(date_diff('second', TIMESTAMP '2024-01-01 00:00:00', ts) / 604800.0) * 7 AS INTEGER))
               AS window_start
      FROM (SELECT bank_name, rating, {_iso('scraped_at')} AS ts FROM raw_reviews) WHERE ts IS NOT NULL)
GROUP BY bank_name, window_start
"""

UPSERT_ADDRESS_MAP_SQL = f"""
SELECT url, address, seq AS fetched_seq, scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn
      FROM place_details
      WHERE error IS NULL AND address IS NOT NULL AND {_strip('address')} <> '' AND url IS NOT NULL)
WHERE rn = 1
"""

REVIEW_HISTORY_SQL = f"""
WITH named AS (
  SELECT branch_url, {_strip('reviewer_name')} AS reviewer_name, {_iso('scraped_at')} AS seen_at, seq,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, review_text
  FROM raw_reviews
),
states AS (
  SELECT * FROM named
  WHERE branch_url IS NOT NULL AND seen_at IS NOT NULL AND reviewer_name NOT IN ('', 'Anonymous', 'More')
  QUALIFY row_number() OVER (PARTITION BY branch_url, reviewer_name, seen_at
                             ORDER BY seq DESC NULLS LAST, rating DESC NULLS LAST, review_text DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND rating IS NOT DISTINCT FROM lag(rating) OVER w
                      AND review_text IS NOT DISTINCT FROM lag(review_text) OVER w THEN 0 ELSE 1 END AS starts
  FROM states WINDOW w AS (PARTITION BY branch_url, reviewer_name ORDER BY seen_at)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY branch_url, reviewer_name ORDER BY seen_at) AS version FROM marked
)
SELECT branch_url, reviewer_name, CAST(version AS INTEGER) AS version, any_value(rating) AS rating,
       any_value(review_text) AS review_text, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY branch_url, reviewer_name ORDER BY version) AS valid_to, count(*) AS times_seen
FROM numbered GROUP BY branch_url, reviewer_name, version
"""

CONSOLIDATE_BRANCHES_SQL = r"""
WITH urls AS (
  SELECT branch_url, arg_max(raw_branches, seq) AS last, arg_min(bank_name, seq) AS first_bank,
         coalesce(list_sort(list(DISTINCT bank_name) FILTER (bank_name IS NOT NULL)), []) AS listed_banks, count(*) AS listings,
         lower(url_decode(replace(regexp_extract(branch_url, '/maps/place/([^/]*)', 1), '+', ' '))) AS name
  FROM raw_branches WHERE branch_url IS NOT NULL GROUP BY branch_url
),
found AS (
  SELECT branch_url, b.bank_name FROM urls JOIN banks b ON b.bank_name <> '' AND contains(name, lower(b.bank_name))
  QUALIFY row_number() OVER (PARTITION BY branch_url ORDER BY strpos(name, lower(b.bank_name)), length(b.bank_name) DESC, b.bank_name) = 1
)
SELECT last.seq AS seq, coalesce(f.bank_name, first_bank) AS bank_name, last.branch_name AS branch_name, branch_url,
       last.address AS address, last.rating AS rating, last.review_count AS review_count, listed_banks, listings
FROM urls LEFT JOIN found f USING (branch_url)
UNION ALL
SELECT seq, bank_name, branch_name, branch_url, address, rating, review_count,
       CASE WHEN bank_name IS NULL THEN [] ELSE [bank_name] END, 1
FROM raw_branches WHERE branch_url IS NULL
"""

VOLUME_ANOMALIES_SQL = f"""
WITH found AS (
  SELECT bank_name, CAST(date_trunc('week', {_iso('scraped_at')}) AS DATE) AS week_start FROM raw_reviews
  WHERE {_iso('scraped_at')} IS NOT NULL
),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM found),
counts AS (
  SELECT b.bank_name, w.week_start,
         (SELECT count(*) FROM found f WHERE f.bank_name IS NOT DISTINCT FROM b.bank_name AND f.week_start = w.week_start) AS reviews
  FROM (SELECT DISTINCT bank_name FROM found) b, weeks w
),
usual AS (
  SELECT *, list(reviews) OVER (PARTITION BY bank_name ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS before FROM counts
),
expecting AS (SELECT *, CASE WHEN len(before) = 12 THEN list_median(before) END AS expected FROM usual),
spreading AS (
  SELECT *, CASE WHEN expected IS NOT NULL
                 THEN greatest(1.5 * list_median([abs(n - expected) FOR n IN before]), sqrt(expected), 1.0) END AS spread FROM expecting
)
SELECT bank_name, week_start, reviews, expected, spread,
       CASE WHEN expected IS NULL THEN NULL WHEN reviews < expected - 3 * spread THEN 'low'
            WHEN reviews > expected + 3 * spread THEN 'high' ELSE 'normal' END AS status
FROM spreading
"""

ALL = {
    "volume_anomalies": VOLUME_ANOMALIES_SQL,
    "enrich_branches": ENRICH_BRANCHES_SQL,
    "build_address_map": BUILD_ADDRESS_MAP_SQL,
    "valid_review_text": VALID_REVIEW_TEXT_SQL,
    "update_addresses": UPDATE_ADDRESSES_SQL,
    "normalize_review_dates": NORMALIZE_REVIEW_DATES_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "stage_branches": STAGE_BRANCHES_SQL,
    "stage_reviews": STAGE_REVIEWS_SQL,
    "dim_bank": DIM_BANK_SQL,
    "dim_branch": DIM_BRANCH_SQL,
    "dim_date": DIM_DATE_SQL,
    "classify_city": CLASSIFY_CITY_SQL,
    "postal_code": POSTAL_CODE_SQL,
    "stream_review_dedup": DEDUP_REVIEWS_SQL,
    "collection_summary": COLLECTION_SUMMARY_SQL,
    "cleaning_summary": CLEANING_SUMMARY_SQL,
    "reviews_by_year": REVIEWS_BY_YEAR_SQL,
    "reviews_by_rating": REVIEWS_BY_RATING_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "load_verification": LOAD_VERIFICATION_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "unparsed_review_dates": UNPARSED_REVIEW_DATES_SQL,
    "cross_branch_duplicates": CROSS_BRANCH_DUPLICATES_SQL,
    "orphan_reviews": ORPHAN_REVIEWS_SQL,
    "branch_key_conflicts": BRANCH_KEY_CONFLICTS_SQL,
    "branch_leaderboard": BRANCH_LEADERBOARD_SQL,
    "listed_vs_actual_rating": LISTED_VS_ACTUAL_RATING_SQL,
    "repeat_reviewers": REPEAT_REVIEWERS_SQL,
    "reviewer_bursts": REVIEWER_BURSTS_SQL,
    "branch_rating_trend": BRANCH_RATING_TREND_SQL,
    "stream_bank_counts": STREAM_BANK_COUNTS_SQL,
    "stream_weekly_windows": STREAM_WEEKLY_WINDOWS_SQL,
    "upsert_address_map": UPSERT_ADDRESS_MAP_SQL,
}
