"""DuckDB statements of what several jobs return, used to test the Spark jobs.

Each constant is one SQL text over the tables registered as views under their own
names (raw_listings, crawl_runs, ...). The text rules are written out in DuckDB's
dialect: RE2 regular expressions, lambdas over lists, ``trunc`` before an integer
cast (DuckDB would round), explicit casts where DuckDB widens integer types.
"""

from __future__ import annotations

from immolake.functions import text as T
from immolake.functions.text import _digit_table

# Python's str.strip whitespace: ASCII controls 09-0D and 1C-1F, space, and the
# Unicode white-space characters.
_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+')"
    return f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || lower(w[2:])), '')"


def parse_number(x: str) -> str:
    src, dst = _digit_table()
    found = f"regexp_extract(replace({x}, ' ', ''), '(\\p{{Nd}}+(?:[.,]\\p{{Nd}}+)?)', 1)"
    folded = f"replace(translate({found}, {_q(src)}, {_q(dst)}), ',', '.')"
    return f"TRY_CAST(NULLIF({folded}, '') AS DOUBLE)"


def parse_integer(x: str) -> str:
    return f"TRY_CAST(trunc({parse_number(x)}) AS INTEGER)"


def city_key(x: str) -> str:
    cases = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in T.CITY_ALIASES.items())
    return f"coalesce(CASE {x} {cases} END, {title(x)})"


def first_of(lowered: str, words, names) -> str:
    whens = " ".join(f"WHEN contains({lowered}, {_q(w)}) THEN {_q(n)}" for w, n in zip(words, names))
    return f"CASE {whens} END"


def city_from_text(lowered: str) -> str:
    names = [T.CITY_ALIASES.get(w, w.title()) for w in T.KNOWN_CITIES]
    return first_of(lowered, T.KNOWN_CITIES, names)


def district_from_title(lowered: str) -> str:
    return first_of(lowered, T.KNOWN_DISTRICTS, [d.title() for d in T.KNOWN_DISTRICTS])


def _prepared(source: str) -> str:
    """CTE chain: parsed and imputed columns of every row of ``source``."""
    parts = f"list_filter(list_transform(string_split(ls, ','), lambda x: {strip("x")}), lambda x: x <> '')"
    return f"""
p0 AS (
  SELECT *, coalesce(title, 'Annonce sans titre') AS title_f, {strip('location')} AS ls,
         {parse_number('price')} AS price_mad, {parse_number('surface')} AS area_m2,
         {parse_integer('rooms')} AS bedrooms, {parse_integer('baths')} AS bathrooms
  FROM {source}
),
p1 AS (SELECT *, {parts} AS parts, lower(title_f) AS lt FROM p0),
p2 AS (
  SELECT *,
    lower({strip("replace(CASE WHEN len(parts) >= 2 THEN parts[1] ELSE ls END, 'Appartements dans', '')")}) AS ck,
    CASE WHEN location IS NOT NULL AND len(parts) >= 2 THEN {title('parts[2]')} ELSE 'Non renseigne' END
      AS loc_district
  FROM p1
),
p3 AS (SELECT *, CASE WHEN location IS NOT NULL THEN {city_key('ck')} END AS loc_city FROM p2),
prep AS (
  SELECT *, coalesce(loc_city, {city_from_text('lt')}) AS city,
    CASE WHEN loc_district = 'Non renseigne' THEN coalesce({district_from_title('lt')}, 'Non renseigne')
         ELSE loc_district END AS district
  FROM p3
)"""


_FIRSTS = """
firsts AS (
  SELECT * FROM raw_listings WHERE link IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY row_id) = 1
)"""

_CLEAN_SELECT = """
  SELECT link AS source_url, title_f AS title, city, district, price_mad, area_m2, bedrooms, bathrooms,
    CAST(NULL AS INTEGER) AS floor_no, CAST(NULL AS INTEGER) AS construction_year,
    CAST(NULL AS INTEGER) AS estimated_age, price_mad / NULLIF(area_m2, 0) AS price_per_m2,
    TIMESTAMP '2024-03-15 10:30:00' AS extracted_at,
    CASE WHEN link IS NULL OR price_mad IS NULL OR city IS NULL THEN 'REVIEW' ELSE 'VALID' END
      AS data_quality_status, row_id, seen_at, loc_city, loc_district
  FROM prep
  WHERE price_mad IS NOT NULL AND city IS NOT NULL AND area_m2 BETWEEN 10 AND 500"""

_CLEAN_CTES = f"WITH {_FIRSTS},{_prepared('firsts')},\nclean AS ({_CLEAN_SELECT})"

CLEAN_LISTINGS_SQL = _CLEAN_CTES + """
SELECT source_url, title, city, district, price_mad, area_m2, bedrooms, bathrooms, floor_no,
       construction_year, estimated_age, price_per_m2, extracted_at, data_quality_status
FROM clean"""

DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM raw_listings
QUALIFY row_number() OVER (PARTITION BY link ORDER BY row_id) = 1"""

PARSE_NUMBER_SQL = f"""
SELECT row_id, {parse_number('price')} AS price_mad, {parse_number('surface')} AS area_m2
FROM raw_listings"""

PARSE_INTEGER_SQL = f"""
SELECT row_id, {parse_integer('rooms')} AS bedrooms, {parse_integer('baths')} AS bathrooms
FROM raw_listings"""

CITY_FROM_TEXT_SQL = f"SELECT row_id, {city_from_text('lower(title)')} AS city FROM raw_listings"

DISTRICT_FROM_TITLE_SQL = (
    f"SELECT row_id, {district_from_title('lower(title)')} AS district FROM raw_listings")

STANDARDIZE_CITY_SQL = f"""
SELECT location, {city_key(f"lower({strip('location')})")} AS city
FROM (SELECT DISTINCT location FROM raw_listings WHERE location IS NOT NULL)"""

_PREP_ALL = f"WITH {_prepared('raw_listings')}"

SPLIT_LOCATION_SQL = _PREP_ALL + "\nSELECT row_id, loc_city AS city, loc_district AS district FROM prep"

IMPUTE_LOCATION_SQL = _PREP_ALL + "\nSELECT row_id, city, district FROM prep"

QUALITY_STATUS_SQL = _PREP_ALL + """
SELECT row_id, CASE WHEN link IS NULL OR price_mad IS NULL OR city IS NULL THEN 'REVIEW' ELSE 'VALID' END
  AS status FROM prep"""

CLEANING_SHAPE_SQL = _CLEAN_CTES + """
SELECT CAST((SELECT count(*) FROM raw_listings) AS BIGINT) AS rows_before, 7 AS cols_before,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS rows_after, 14 AS cols_after"""

REJECTED_LISTINGS_SQL = f"""
WITH firstid AS (SELECT min(row_id) AS fid FROM raw_listings GROUP BY link),
{_prepared('raw_listings')}
SELECT row_id, link,
  CASE WHEN row_id NOT IN (SELECT fid FROM firstid) THEN 'duplicate_link'
       WHEN link IS NULL THEN 'missing_url'
       WHEN price_mad IS NULL THEN 'missing_price'
       WHEN city IS NULL THEN 'missing_city'
       WHEN area_m2 IS NULL OR area_m2 < 10 OR area_m2 > 500 THEN 'area_out_of_range' END AS reason
FROM prep
WHERE row_id NOT IN (SELECT fid FROM firstid) OR link IS NULL OR price_mad IS NULL OR city IS NULL
   OR area_m2 IS NULL OR area_m2 < 10 OR area_m2 > 500"""

LISTINGS_BY_CITY_MONTH_SQL = _CLEAN_CTES + """
SELECT city, CAST(year(seen_at) AS INTEGER) AS year, CAST(month(seen_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS listings, avg(price_per_m2) AS avg_price_per_m2
FROM clean GROUP BY ALL"""

CITY_IMPUTATION_AUDIT_SQL = _CLEAN_CTES + """
SELECT CASE WHEN loc_city IS NOT NULL THEN 'location' ELSE 'title' END AS city_source,
       CASE WHEN loc_district <> 'Non renseigne' THEN 'location'
            WHEN district <> 'Non renseigne' THEN 'title' ELSE 'default' END AS district_source,
       CAST(count(*) AS BIGINT) AS listings
FROM clean GROUP BY ALL"""

DIM_TIME_BY_SEEN_DATE_SQL = _CLEAN_CTES + """
SELECT DISTINCT CAST(strftime(CAST(seen_at AS DATE), '%Y%m%d') AS INTEGER) AS time_key,
       CAST(seen_at AS DATE) AS full_date, CAST(year(seen_at) AS INTEGER) AS year,
       CAST(quarter(seen_at) AS INTEGER) AS quarter, CAST(month(seen_at) AS INTEGER) AS month,
       CAST(day(seen_at) AS INTEGER) AS day
FROM clean"""

PRICE_PER_M2_BY_CITY_SQL = _CLEAN_CTES + """
, keyed AS (SELECT CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
    '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END
    AS city, CAST(CAST(price_per_m2 AS VARCHAR) AS DECIMAL(14,2)) AS ppm FROM clean)
SELECT city, CAST(count(*) AS BIGINT) AS listings, avg(CAST(ppm AS DOUBLE)) AS avg_price_per_m2,
       min(ppm) AS min_price_per_m2, max(ppm) AS max_price_per_m2
FROM keyed GROUP BY city"""

LISTING_SIGHTINGS_SQL = """
SELECT link, CAST(count(*) AS BIGINT) AS sightings, CAST(count(DISTINCT crawl_id) AS BIGINT) AS crawls,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM raw_listings WHERE link IS NOT NULL GROUP BY link"""

DAILY_NEW_LISTINGS_SQL = """
WITH per_day AS (SELECT CAST(seen_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS sightings
                 FROM raw_listings GROUP BY 1),
firsts AS (SELECT CAST(min(seen_at) AS DATE) AS day FROM raw_listings WHERE link IS NOT NULL GROUP BY link),
news AS (SELECT day, count(*) AS n FROM firsts GROUP BY day)
SELECT p.day, p.sightings, CAST(coalesce(n.n, 0) AS BIGINT) AS new_links
FROM per_day p LEFT JOIN news n ON p.day = n.day"""

TOP_REPEATED_LINKS_SQL = """
WITH c AS (SELECT link, count(*) AS sightings FROM raw_listings WHERE link IS NOT NULL GROUP BY link),
r AS (SELECT *, row_number() OVER (ORDER BY sightings DESC, link ASC) AS rank_no FROM c)
SELECT CAST(rank_no AS INTEGER) AS rank_no, link, CAST(sightings AS BIGINT) AS sightings,
       sightings / (SELECT count(*) FROM raw_listings) AS share
FROM r WHERE rank_no <= 10"""

LATEST_LISTING_VERSION_SQL = """
SELECT * FROM raw_listings WHERE link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY seen_at DESC, row_id DESC) = 1"""

STALE_LISTINGS_SQL = f"""
WITH ref AS (
  SELECT started_at FROM crawl_runs WHERE lower({strip('status')}) = 'finished'
  ORDER BY started_at DESC, crawl_id DESC LIMIT 1
),
last AS (
  SELECT link, seen_at AS last_seen, crawl_id AS last_crawl_id FROM raw_listings WHERE link IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY seen_at DESC, row_id DESC) = 1
)
SELECT last.* FROM last, ref WHERE last.last_seen < ref.started_at"""

CRAWL_COVERAGE_SQL = f"""
WITH r AS (SELECT crawl_id, count(*) AS raw_rows, count(DISTINCT link) AS distinct_links,
                  min(seen_at) AS first_seen, max(seen_at) AS last_seen FROM raw_listings GROUP BY crawl_id),
p AS (SELECT crawl_id, count(*) AS pages FROM listing_pages GROUP BY crawl_id)
SELECT c.crawl_id, lower({strip('c.status')}) AS status, CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(r.distinct_links, 0) AS BIGINT) AS distinct_links,
       CAST(coalesce(p.pages, 0) AS BIGINT) AS pages, r.first_seen, r.last_seen
FROM crawl_runs c LEFT JOIN r ON c.crawl_id = r.crawl_id LEFT JOIN p ON c.crawl_id = p.crawl_id"""

LISTING_PRICE_CHANGES_SQL = f"""
WITH priced AS (
  SELECT link, row_id, seen_at, {parse_number('price')} AS price FROM raw_listings WHERE link IS NOT NULL
),
seq AS (
  SELECT *, lag(price) OVER (PARTITION BY link ORDER BY seen_at, row_id) AS old_price
  FROM priced WHERE price IS NOT NULL
)
SELECT link, row_id, seen_at, old_price, price AS new_price FROM seq
WHERE old_price IS NOT NULL AND old_price <> price"""

PARSE_FAILURE_PROFILE_SQL = f"""
WITH f AS (
  SELECT 'price' AS field, price AS text, {parse_number('price')} IS NULL AS bad FROM raw_listings
  UNION ALL SELECT 'surface', surface, {parse_number('surface')} IS NULL FROM raw_listings
  UNION ALL SELECT 'rooms', rooms, {parse_integer('rooms')} IS NULL FROM raw_listings
  UNION ALL SELECT 'baths', baths, {parse_integer('baths')} IS NULL FROM raw_listings
)
SELECT field, CAST(count(text) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE text IS NOT NULL AND bad) AS BIGINT) AS unparsed,
       CAST(count(DISTINCT text) FILTER (WHERE text IS NOT NULL AND bad) AS BIGINT) AS distinct_unparsed
FROM f GROUP BY field"""

PAGE_COUNTS_BY_CRAWL_SQL = """
SELECT crawl_id, CAST(count(*) AS BIGINT) AS pages, CAST(count(*) FILTER (WHERE html IS NULL) AS BIGINT)
  AS null_html FROM listing_pages GROUP BY crawl_id"""
