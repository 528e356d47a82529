"""SQL statements (DuckDB dialect) stating what some deterministic jobs return.

Each constant reads the input tables by name and returns the same rows and
columns as the job it is named after. The test suite runs them with DuckDB
over the same Parquet tables and compares the results with Spark's.
"""

_NA = ("'', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', "
       "'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")
_MASTER_TEXT = ["listing_title", "price_cad", "link", "city_name", "scrape_date", "status", "sold_date",
                "condition", "kilometres", "transmission", "drivetrain", "seats", "body_style", "colour",
                "model"]


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END AS {c}"


# The master file with missing-value tokens as nulls.
READ_RAW_MASTER_SQL = (
    "SELECT ingest_seq, " + ", ".join(_nulled(c) for c in _MASTER_TEXT) + " FROM listing_master")

_RAW = f"({READ_RAW_MASTER_SQL})"

_BRANDS = ["ford", "chev", "gmc", "dodge", "ram", "toyota", "honda", "nissan", "mazda", "vw", "volkswagen",
           "bmw", "mercedes", "audi", "kia", "hyundai", "jeep", "subaru", "lexus", "acura", "infiniti",
           "tesla", "porsche", "land rover"]

# Title year (first 19xx/20xx word, else '0000') and first listed brand in the lower-cased title.
TITLE_YEAR_BRAND_SQL = f"""
WITH t AS (SELECT ingest_seq, lower(coalesce(listing_title, 'nan')) AS t FROM {_RAW} m)
SELECT ingest_seq,
       CASE WHEN regexp_matches(t, '\\b(19|20)\\d{{2}}\\b') THEN regexp_extract(t, '\\b(19|20)\\d{{2}}\\b', 0)
            ELSE '0000' END AS title_year,
       CASE {' '.join(f"WHEN contains(t, '{b}') THEN '{b}'" for b in _BRANDS)} ELSE 'unknown' END AS brand
FROM t
"""

# New-today and sold-within-a-day rows of the master file.
REPOST_CANDIDATES_SQL = f"""
WITH d AS (
  SELECT ingest_seq, status,
         CASE WHEN regexp_matches(scrape_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
              THEN try_strptime(scrape_date, '%Y-%m-%d')::DATE END AS scrape_date,
         CASE WHEN regexp_matches(sold_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
              THEN try_strptime(sold_date, '%Y-%m-%d')::DATE END AS sold_date
  FROM {_RAW} m),
today AS (SELECT max(scrape_date) AS today FROM d)
SELECT ingest_seq,
       CASE WHEN status = 'Active' AND scrape_date = today THEN 'new' ELSE 'sold' END AS role,
       scrape_date, sold_date
FROM d, today
WHERE (status = 'Active' AND scrape_date = today)
   OR (status = 'Sold' AND sold_date >= today - INTERVAL 1 DAY)
"""

# Odometer read as digits only (matching) and as a strict integer (loading).
PARSE_KILOMETRES_SQL = f"""
SELECT ingest_seq,
       CASE WHEN regexp_replace(kilometres, '[^0-9]', '', 'g') <> ''
            THEN TRY_CAST(regexp_replace(kilometres, '[^0-9]', '', 'g') AS BIGINT) END AS km_match,
       COALESCE(CASE WHEN regexp_matches(replace(kilometres, ',', ''), '^\\s*[+-]?\\d+\\s*$')
                     THEN TRY_CAST(trim(replace(kilometres, ',', '')) AS BIGINT) END, 0) AS km_load
FROM {_RAW} m
"""

# Links of unsold master rows whose details are still to be fetched.
DETAIL_WORKLIST_SQL = """
SELECT trim(link) AS link, min(ingest_seq) AS ingest_seq
FROM listing_master
WHERE (status IS NULL OR status <> 'Sold')
  AND link IS NOT NULL AND trim(link) <> ''
  AND (body_style IS NULL OR body_style = '' OR body_style = 'Pending')
GROUP BY trim(link)
"""

_GEO_TYPE = "STRUCT(name VARCHAR, admin1 VARCHAR, country VARCHAR, longitude DOUBLE, latitude DOUBLE)[]"

# First Alberta result, else first Canadian, else first result of each geocoding response.
PICK_GEOCODE_SQL = f"""
WITH r AS (
  SELECT query,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.results') AS {_GEO_TYPE}) END AS res
  FROM geocode_responses),
p AS (
  SELECT query, COALESCE(list_filter(res, lambda x: x.admin1 = 'Alberta')[1],
                         list_filter(res, lambda x: x.country = 'Canada')[1], res[1]) AS p
  FROM r)
SELECT query, p.name AS name, p.admin1 AS admin1, p.country AS country,
       p.longitude AS longitude, p.latitude AS latitude
FROM p
"""

# Up to eight Alberta, Canada suggestions per typed query of two or more characters.
SUGGEST_CITIES_SQL = f"""
WITH r AS (
  SELECT query,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.results') AS {_GEO_TYPE}) END AS res
  FROM geocode_responses
  WHERE length(trim(query)) >= 2),
k AS (
  SELECT query, list_filter(res, lambda x: x.admin1 = 'Alberta' AND x.country = 'Canada')[1:8] AS kept FROM r),
u AS (SELECT query, unnest(kept) AS s, generate_subscripts(kept, 1) AS rank FROM k)
SELECT query, CAST(rank AS INTEGER) AS rank, s.name AS name, s.name || ', ' || s.admin1 AS display_name,
       s.longitude AS longitude, s.latitude AS latitude
FROM u
"""

# Road kilometres from ORS (routes[0].summary.distance) or OSRM (routes[0].distance when code is Ok).
PARSE_ROUTE_RESPONSES_SQL = """
WITH j AS (SELECT hub, place, provider, CASE WHEN json_valid(body) THEN body END AS b FROM route_responses)
SELECT hub, place, provider,
       round(CASE WHEN provider = 'ors'
                  THEN TRY_CAST(json_extract(b, '$.routes[0].summary.distance') AS DOUBLE)
                  WHEN provider = 'osrm' AND json_extract_string(b, '$.code') = 'Ok'
                  THEN TRY_CAST(json_extract(b, '$.routes[0].distance') AS DOUBLE) END / 1000.0, 2)
         AS distance_km
FROM j
"""

# First daily mean temperature and weather code of each weather response with a temperature.
PARSE_WEATHER_RESPONSES_SQL = """
WITH j AS (
  SELECT city_name, weather_date, fetched_at,
         TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END,
                               '$.daily.temperature_2m_mean[0]') AS DOUBLE) AS t,
         TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END,
                               '$.daily.weathercode[0]') AS INTEGER) AS c
  FROM weather_responses)
SELECT city_name, weather_date, fetched_at, CAST(round(t, 2) AS DECIMAL(5,2)) AS temperature_c,
       c AS weather_code
FROM j WHERE t IS NOT NULL
"""

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"


def _strip(expr: str) -> str:
    return _TRIM.format(expr)


_FILL = ["condition", "transmission", "drivetrain", "seats", "body_style", "colour", "model"]

# Detail attributes with nulls as 'Unknown' (repost marking does not touch them).
FILL_UNKNOWN_SQL = ("SELECT ingest_seq, " + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in _FILL)
                    + f" FROM {_RAW} m")

_SPLIT = f"""
SELECT ingest_seq, city_name,
       CASE WHEN regexp_matches(model, '^\\d{{4}}') THEN CAST(regexp_extract(model, '^(\\d{{4}})', 1) AS INTEGER) END
         AS year,
       CASE WHEN regexp_matches(model, '^\\d{{4}}\\s+(.*?)(?:,|$)')
            THEN upper({_strip("regexp_extract(model, '^\\d{4}\\s+(.*?)(?:,|$)', 1)")}) END AS base_model,
       CASE WHEN regexp_matches(model, ',\\s*(.*)$')
            THEN upper({_strip("regexp_extract(model, ',\\s*(.*)$', 1)")}) ELSE 'UNKNOWN' END AS trim
FROM (SELECT ingest_seq, city_name, coalesce(model, 'Unknown') AS model FROM {_RAW} m0) m
"""

# Year, upper-case base model and trim split from the model text.
SPLIT_MODEL_SQL = f"SELECT ingest_seq, year, base_model, trim FROM ({_SPLIT}) s"


def _binned(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL AND count(*) OVER (PARTITION BY {c}) >= 10 THEN {c} "
            f"ELSE 'OTHER' END AS {c}")


# Base models, trims and locations seen fewer than 10 times (or null) binned to 'OTHER'.
BIN_RARE_CATEGORIES_SQL = (f"SELECT ingest_seq, {_binned('base_model')}, {_binned('trim')}, "
                           f"{_binned('city_name')} FROM ({_SPLIT}) s")

_PROFILE = ["city_name", "condition", "transmission", "drivetrain", "seats", "body_style", "colour",
            "year", "trim", "base_model"]
_CLEAN_PROFILE = f"""
SELECT b.city_name, f.condition, f.transmission, f.drivetrain, f.seats, f.body_style, f.colour,
       s.year, b.trim, b.base_model
FROM ({FILL_UNKNOWN_SQL}) f JOIN ({BIN_RARE_CATEGORIES_SQL}) b USING (ingest_seq)
     JOIN ({SPLIT_MODEL_SQL}) s USING (ingest_seq)
"""

# Exact distinct non-null values per categorical column of the cleaned listings, and their total.
CATEGORY_CARDINALITY_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, CAST(count(DISTINCT CAST({c} AS VARCHAR)) AS BIGINT) "
    f"AS distinct_values FROM ({_CLEAN_PROFILE}) p" for i, c in enumerate(_PROFILE)) + """)
SELECT column_name, distinct_values FROM c
UNION ALL SELECT 'total', CAST(sum(distinct_values) AS BIGINT) FROM c
"""

# Geocodable place of each distinct location label of the typed listings.
ALIAS_CITY_SQL = f"""
WITH names AS (
  SELECT DISTINCT CASE WHEN city_name IS NULL OR {_strip('city_name')} = '' THEN 'UNKNOWN'
                       ELSE upper({_strip('city_name')}) END AS city_name
  FROM ({BIN_RARE_CATEGORIES_SQL}) b)
SELECT city_name,
       CASE upper({_strip('city_name')})
         WHEN 'STRATHCONA COUNTY' THEN 'Sherwood Park' WHEN 'ROCKY VIEW COUNTY' THEN 'Airdrie'
         WHEN 'FOOTHILLS COUNTY' THEN 'Okotoks' WHEN 'TSUU T''INA' THEN 'Calgary'
         WHEN 'BANFF / CANMORE' THEN 'Canmore' WHEN 'SOUTH LETHBRIDGE' THEN 'Lethbridge'
         WHEN 'ALBERTA' THEN 'Edmonton' WHEN 'OTHER' THEN 'Red Deer' WHEN 'LANGDON' THEN 'Chestermere'
         WHEN 'ACADIA' THEN 'Calgary' WHEN 'SWEET GRASS' THEN 'Edmonton' WHEN 'FOOTHILLS' THEN 'Calgary'
         WHEN 'NORTHEAST CALGARY' THEN 'Calgary' WHEN 'NORTHWEST CALGARY' THEN 'Calgary'
         WHEN 'SOUTHEAST CALGARY' THEN 'Calgary' WHEN 'SOUTHWEST CALGARY' THEN 'Calgary'
         WHEN 'NORTH CENTRAL EDMONTON' THEN 'Edmonton' WHEN 'SOUTHEAST EDMONTON' THEN 'Edmonton'
         WHEN 'NORTHWEST EDMONTON' THEN 'Edmonton' WHEN 'WEST EDMONTON' THEN 'Edmonton'
         WHEN 'NORTHEAST EDMONTON' THEN 'Edmonton' WHEN 'SOUTHWEST EDMONTON' THEN 'Edmonton'
         ELSE {_strip('city_name')} END AS query
FROM names
"""


def _text(expr: str) -> str:
    """Tag-free, entity-decoded, trimmed text of a markup fragment (DuckDB)."""
    out = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&#x27;", "''"),
                         ("&apos;", "''"), ("&nbsp;", " "), ("&amp;", "&")]:
        out = f"replace({out}, '{entity}', '{char}')"
    return _strip(out)


_CARDS = f"""
WITH s AS (
  SELECT page_id, snapshot_date, region, region_seq, page_no,
         regexp_extract_all(html, '(?is)<section\\b[^>]*\\bdata-testid="[^"]*listing-card[^"]*"[^>]*>(.*?)</section>', 1)
           AS cards
  FROM search_pages),
c AS (
  SELECT page_id, snapshot_date, region, region_seq, page_no, unnest(cards) AS card,
         generate_subscripts(cards, 1) AS card_no
  FROM s),
f AS (
  SELECT *, regexp_extract(card, '(?is)(<a\\b[^>]*\\bdata-testid="listing-link"[^>]*>)', 1) AS anchor
  FROM c WHERE regexp_matches(card, '(?is)<a\\b[^>]*\\bdata-testid="listing-link"[^>]*>'))
SELECT page_id, CAST(card_no AS INTEGER) AS card_no, snapshot_date, region, region_seq, page_no,
       {_text("regexp_extract(card, '(?is)<a\\b[^>]*\\bdata-testid=\"listing-link\"[^>]*>(.*?)</a>', 1)")} AS title,
       CASE WHEN starts_with({_strip(_text("regexp_extract(anchor, '(?is)\\bhref\\s*=\\s*\"([^\"]*)\"', 1)"))}, 'http')
            THEN {_text("regexp_extract(anchor, '(?is)\\bhref\\s*=\\s*\"([^\"]*)\"', 1)")}
            ELSE 'https://ads.example.net' || {_text("regexp_extract(anchor, '(?is)\\bhref\\s*=\\s*\"([^\"]*)\"', 1)")}
       END AS link,
       CASE WHEN regexp_matches(card, '(?is)data-testid="listing-price"')
            THEN {_text("regexp_extract(card, '(?is)data-testid=\"listing-price\"[^>]*>(.*?)</p>', 1)")} END
         AS price_text,
       CASE WHEN regexp_matches(card, '(?is)data-testid="listing-location"')
            THEN {_text("regexp_extract(card, '(?is)data-testid=\"listing-location\"[^>]*>(.*?)</p>', 1)")}
            ELSE region END AS city
FROM f
"""

# One row per anchored listing card of every stored search page.
EXTRACT_LISTING_CARDS_SQL = _CARDS

# Per crawl day and link, the first card in crawl order, kept when its price parses and is at least 500.
DAILY_SNAPSHOT_SQL = f"""
WITH c AS ({_CARDS}),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, link
                               ORDER BY region_seq, page_no, page_id, card_no) AS rn
  FROM c),
p AS (
  SELECT snapshot_date, link, title AS listing_title, city AS city_name, region,
         regexp_replace(price_text, '[$,]', '', 'g') AS t
  FROM firsts WHERE rn = 1)
SELECT snapshot_date, link, listing_title,
       CAST(t AS DOUBLE) AS price_cad, city_name, region
FROM p
WHERE regexp_matches(t, '\\d') AND regexp_matches(t, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$')
  AND CAST(t AS DOUBLE) >= 500
"""


def _label(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {_strip(c)} = '' THEN 'UNKNOWN' ELSE upper({_strip(c)}) END"


# Typed values that the seven validation rules and the constraint checks read. Repost marking only
# turns ACTIVE into ACTIVE_REPOST and SOLD into RESHELVED, both valid, so it changes no rule outcome.
_TYPED = f"""
SELECT m.ingest_seq, m.listing_title, m.link,
       COALESCE(CASE WHEN regexp_matches(m.price_cad, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$')
                     THEN TRY_CAST(round(TRY_CAST(trim(m.price_cad) AS DOUBLE), 2) AS DECIMAL(15,2)) END,
                0) AS price_cad,
       COALESCE(CASE WHEN regexp_matches(replace(m.kilometres, ',', ''), '^\\s*[+-]?\\d+\\s*$')
                     THEN TRY_CAST(trim(replace(m.kilometres, ',', '')) AS BIGINT) END, 0) AS kilometres,
       COALESCE(s.year, 0) AS year,
       CASE WHEN regexp_matches(m.scrape_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
            THEN try_strptime(m.scrape_date, '%Y-%m-%d')::DATE END AS scrape_date,
       CASE WHEN regexp_matches(m.sold_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
            THEN try_strptime(m.sold_date, '%Y-%m-%d')::DATE END AS sold_date,
       {_label('m.status')} AS status, {_label('coalesce(m.condition, ' + chr(39) + 'Unknown' + chr(39) + ')')} AS condition,
       {_label('coalesce(m.transmission, ' + chr(39) + 'Unknown' + chr(39) + ')')} AS transmission
FROM {_RAW} m JOIN ({SPLIT_MODEL_SQL}) s USING (ingest_seq)
"""

_RULES = [
    ("Price_CAD out of range", "price_cad BETWEEN 1 AND 10000000"),
    ("Kilometres out of range", "kilometres BETWEEN 0 AND 2000000"),
    ("Kilometres is a placeholder", "kilometres NOT IN (1, 99, 123, 1234, 12345, 111111, 123456, 999999)"),
    ("Year out of range", "year BETWEEN 1900 AND 2027"),
    ("Status invalid", "status IN ('SOLD', 'ACTIVE', 'ACTIVE_REPOST', 'RESHELVED')"),
    ("Condition invalid", "condition IN ('USED', 'DAMAGED', 'SALVAGE', 'LEASE TAKEOVER', 'UNKNOWN')"),
    ("Transmission invalid", "transmission IN ('AUTOMATIC', 'MANUAL', 'SEMI-AUTOMATIC', 'OTHER', 'UNKNOWN')"),
]
_ALL_PASS = " AND ".join(f"coalesce({cond}, false)" for _, cond in _RULES)

# Rows failing each validation rule, and rows passing all or failing any.
RULE_FAILURE_COUNTS_SQL = f"WITH t AS ({_TYPED}) " + " UNION ALL ".join(
    [f"SELECT '{name}' AS item, CAST(count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS BIGINT) AS rows FROM t"
     for name, cond in _RULES]
    + [f"SELECT 'passed', CAST(count(*) FILTER (WHERE {_ALL_PASS}) AS BIGINT) FROM t",
       f"SELECT 'rejected', CAST(count(*) FILTER (WHERE NOT ({_ALL_PASS})) AS BIGINT) FROM t"])

# Valid rows that would break a warehouse constraint (label and hash checks cannot fail after typing).
CHECK_CONSTRAINTS_SQL = f"""
WITH v AS (SELECT * FROM ({_TYPED}) t WHERE {_ALL_PASS})
SELECT ingest_seq, 'title_blank' AS "check" FROM v WHERE listing_title IS NULL OR {_strip('listing_title')} = ''
UNION ALL SELECT ingest_seq, 'scrape_date_missing' FROM v WHERE scrape_date IS NULL
UNION ALL SELECT ingest_seq, 'scrape_date_before_2020' FROM v WHERE scrape_date < DATE '2020-01-01'
UNION ALL SELECT ingest_seq, 'sold_before_scrape' FROM v WHERE sold_date < scrape_date
"""
