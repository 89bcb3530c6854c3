"""Jobs over a landed response batch: decoding, loads and batch audits.

Loads that maintain a table write its next version below the shared work
folder and return what they wrote, together with a summary where the load
reports counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ludex import config
from ludex.functions.parsing import utc_day
from ludex.operators import audit, ingest, matching, merge, normalize
from ludex.plans.common import as_of_column, tables, write_frame, write_table
from ludex.session import checkpoint_dir
from ludex.sources.payloads import read_responses


def _responses(spark, data_dir):
    return read_responses(spark, data_dir)


# ---- decoding -------------------------------------------------------------

def catalog_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app listed on a catalog page, flagged when excluded by name."""
    return normalize.catalog_candidates(_responses(spark, data_dir))


def parse_store_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game rows of accepted store responses."""
    return normalize.parse_store_batch(_responses(spark, data_dir))


def parse_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial rows of stats responses."""
    return normalize.parse_stats_batch(_responses(spark, data_dir))


def parse_tag_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stats response and tag key."""
    return normalize.parse_tag_batch(_responses(spark, data_dir))


def parse_review_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-summary rows of accepted review responses."""
    return normalize.parse_review_batch(_responses(spark, data_dir))


def parse_metadata_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata rows from the first hit of each search response."""
    return normalize.parse_metadata_batch(_responses(spark, data_dir))


# ---- loads ----------------------------------------------------------------

def load_store_catalog(spark: SparkSession, data_dir: str, as_of=None,
                       terms=config.EXCLUDED_NAME_TERMS) -> DataFrame:
    """Upsert accepted store responses of catalog candidates into games.

    Writes the next games table and, beside it, the load's counts.
    """
    games = tables(spark, data_dir, "games")[0]
    responses = _responses(spark, data_dir)
    as_of_col = as_of_column(as_of, responses, "fetched_at")
    # Catalog apps and one winner per game are small and used twice (upsert and
    # counts): decode once, checkpoint, reuse.
    checkpoint_dir(spark)
    apps = normalize.catalog_apps(responses, terms).checkpoint(eager=True)
    winners = ingest.store_winners(responses, terms, apps).checkpoint(eager=True)
    nxt = ingest.load_store_catalog(games, responses, as_of_col, terms, winners=winners)
    out, path = write_table(spark, nxt, "games")
    ingest.ingest_summary(responses, terms, apps=apps, winners=winners).write.parquet(
        f"{path}/_load_summary")
    return out


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested, saved, ignored and excluded apps of one store load."""
    return ingest.ingest_summary(_responses(spark, data_dir))


def new_catalog_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games the batch adds: winning store rows for ids not yet stored."""
    games = tables(spark, data_dir, "games")[0]
    return ingest.new_catalog_games(games, _responses(spark, data_dir))


def store_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games whose price, free flag or name the batch changes."""
    games = tables(spark, data_dir, "games")[0]
    return ingest.store_price_changes(games, _responses(spark, data_dir))


def refresh_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add financials for stored games that have none; write the next table."""
    current, games = tables(spark, data_dir, "game_financials", "games")
    nxt = ingest.refresh_financials(current, games, _responses(spark, data_dir))
    return write_table(spark, nxt, "game_financials")[0]


def refresh_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add review summaries for stored games that have none; write the next table."""
    current, games = tables(spark, data_dir, "game_reviews", "games")
    nxt = ingest.refresh_reviews(current, games, _responses(spark, data_dir))
    return write_table(spark, nxt, "game_reviews")[0]


def refresh_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace tag sets from the latest non-empty stats responses; write the next table."""
    current, games = tables(spark, data_dir, "game_tags", "games")
    nxt = ingest.refresh_tags(current, games, _responses(spark, data_dir))
    return write_table(spark, nxt, "game_tags")[0]


def append_ccu_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's readings of stored games to the snapshot table.

    Only the new readings are written (partitioned by UTC collection day);
    the next table is the stored rows plus that appended version.
    """
    current, games = tables(spark, data_dir, "ccu_snapshots", "games")
    readings = ingest.append_ccu_batch(games, _responses(spark, data_dir))
    readings = readings.withColumn("collected_date", utc_day(F.col("collected_at")))
    appended, _ = write_frame(spark, readings, "ccu_snapshots_appended",
                              partition_by=["collected_date"])
    return merge.append_rows(current, appended)


def fill_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill metadata for games that lack it; write the next table."""
    current, games = tables(spark, data_dir, "game_metadata", "games")
    nxt = ingest.fill_missing_metadata(current, games, _responses(spark, data_dir))
    return write_table(spark, nxt, "game_metadata")[0]


def games_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored games without a metadata row: the metadata load's work list."""
    games, meta = tables(spark, data_dir, "games", "game_metadata")
    return ingest.games_missing_metadata(games, meta)


def match_metadata_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored game linked by name to at most one catalog record."""
    games = tables(spark, data_dir, "games")[0]
    return ingest.match_metadata_by_name(games, _responses(spark, data_dir))


def fuzzy_metadata_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records with nearly the name of a game that exact matching leaves out."""
    games = tables(spark, data_dir, "games")[0]
    return matching.fuzzy_metadata_match(games, _responses(spark, data_dir))


# ---- batch audits ---------------------------------------------------------

def payload_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: responses, well-formed bodies, apps and fetch time range."""
    return audit.payload_parse_report(_responses(spark, data_dir))


def refetch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps fetched more than once from one feed with differing bodies."""
    return audit.refetch_conflicts(_responses(spark, data_dir))


def unknown_app_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: responses for apps not in the games table."""
    games = tables(spark, data_dir, "games")[0]
    return audit.unknown_app_responses(_responses(spark, data_dir), games)


def release_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct release-date texts, their counts and parsed dates."""
    return audit.release_date_formats(_responses(spark, data_dir))


def owner_range_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct owner-range texts, their counts and parsed bounds."""
    return audit.owner_range_texts(_responses(spark, data_dir))


def excluded_name_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exclusion term: apps, apps only it removes, and listings."""
    return audit.excluded_name_terms(_responses(spark, data_dir))


# ---- expected-result SQL (DuckDB) over the stored tables -------------------------

_INT_JSON = "('BIGINT', 'UBIGINT')"


def _json_int(doc: str, path: str, cast: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN {_INT_JSON} "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS {cast}) END")


def _is_object(body: str) -> str:
    return f"(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' ELSE false END)"


def _is_array(body: str) -> str:
    return f"(CASE WHEN json_valid({body}) THEN json_type({body}) = 'ARRAY' ELSE false END)"


_TERMS_ANY = " OR ".join(
    f"contains(lower(name), '{t}')" for t in config.EXCLUDED_NAME_TERMS)

CATALOG_CANDIDATES_SQL = f"""
WITH pages AS (SELECT page, fetched_at, body FROM api_responses
               WHERE feed = 'catalog' AND {_is_object('body')}),
keys AS (SELECT page, fetched_at, body, unnest(json_keys(body)) AS k FROM pages),
rows AS (SELECT TRY_CAST(k AS BIGINT) AS app_id,
           coalesce(json_extract_string(json_extract(body, '$."' || k || '"'), '$.name'), '')
             AS name, page, fetched_at
         FROM keys WHERE regexp_full_match(k, '[0-9]+'))
SELECT app_id, name, page, fetched_at, ({_TERMS_ANY}) AS excluded
FROM rows WHERE app_id IS NOT NULL
"""

_RELEASE_DATE = """(CASE WHEN year(coalesce(
    try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%d %b, %Y'),
    try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%b %d, %Y'),
    try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%Y'))) >= 1 THEN coalesce(
    try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%d %b, %Y'),
    try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%b %d, %Y'),
    try_strptime(regexp_replace({t}, ' +', ' ', 'g'), '%Y'))::DATE END)"""

STORE_ROWS = f"""
WITH s AS (
  SELECT app_id AS requested_id, fetched_at, body,
         json_extract(body, '$."' || app_id || '"') AS e
  FROM api_responses WHERE feed = 'store' AND {_is_object('body')}),
ok AS (
  SELECT * FROM s
  WHERE json_type(e, '$.success') = 'BOOLEAN' AND json_extract_string(e, '$.success') = 'true'
    AND json_extract_string(e, '$.data.type') = 'game'
    AND json_type(e, '$.data.store_appid') IN {_INT_JSON})
SELECT
  TRY_CAST(json_extract(e, '$.data.store_appid') AS BIGINT) AS app_id,
  json_extract_string(e, '$.data.name') AS name,
  {_RELEASE_DATE.format(t="json_extract_string(e, '$.data.release_date.date')")} AS release_date,
  coalesce(len(list_filter(
      coalesce(json_extract_string(e, '$.data.categories[*].description'), [])
      || coalesce(json_extract_string(e, '$.data.genres[*].description'), []),
      lambda x: lower(x) = 'indie')) > 0, false) AS is_indie,
  CASE WHEN json_type(e, '$.data.is_free') = 'BOOLEAN'
       THEN json_extract_string(e, '$.data.is_free') = 'true' ELSE false END AS is_free,
  CASE WHEN json_type(e, '$.data.price_overview.final') IS NULL THEN 0.0
       WHEN json_type(e, '$.data.price_overview.final') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN json_extract(e, '$.data.price_overview.final')::DOUBLE / 100.0 END AS price_usd,
  {_json_int('e', '$.data.metacritic.score')} AS metacritic_score,
  json_extract_string(e, '$.data.short_description') AS short_description,
  fetched_at, requested_id,
  json_extract_string(e, '$.data.release_date.date') AS raw_date, body
FROM ok
"""

PARSE_STORE_BATCH_SQL = f"""
SELECT app_id, name, release_date, is_indie, is_free, price_usd, metacritic_score,
       short_description, fetched_at FROM ({STORE_ROWS}) r
"""

RELEASE_DATE_FORMATS_SQL = f"""
SELECT raw_date AS raw_text, count(*) AS responses, any_value(release_date) AS release_date,
       any_value(release_date) IS NOT NULL AS parsed
FROM ({STORE_ROWS}) r GROUP BY raw_date
"""

_OWNER_PART = "TRY_CAST(replace(replace(string_split({t}, '..')[{i}], ',', ''), ' ', '') AS BIGINT)"
_LO = _OWNER_PART.format(t="raw_owners", i=1)
_HI = _OWNER_PART.format(t="raw_owners", i=2)

_STATS_ROWS = f"""
SELECT app_id,
  CASE WHEN {_LO} IS NOT NULL AND {_HI} IS NOT NULL THEN {_LO} END AS owners_min,
  CASE WHEN {_LO} IS NOT NULL AND {_HI} IS NOT NULL THEN {_HI} END AS owners_max,
  average_playtime, median_playtime, peak_ccu, fetched_at, raw_owners, body
FROM (
  SELECT app_id, fetched_at, body,
    json_extract_string(body, '$.owners') AS raw_owners,
    {_json_int('body', '$.average_forever')} AS average_playtime,
    {_json_int('body', '$.median_forever')} AS median_playtime,
    {_json_int('body', '$.ccu')} AS peak_ccu
  FROM api_responses
  WHERE feed = 'stats' AND {_is_object('body')} AND len(json_keys(body)) > 0) s
"""

PARSE_STATS_BATCH_SQL = f"""
SELECT app_id, owners_min, owners_max, average_playtime, median_playtime, peak_ccu,
       fetched_at FROM ({_STATS_ROWS}) s
"""

OWNER_RANGE_TEXTS_SQL = f"""
SELECT raw_owners AS raw_text, count(*) AS responses, any_value(owners_min) AS owners_min,
  any_value(owners_max) AS owners_max,
  any_value(owners_min) IS NOT NULL AND any_value(owners_max) IS NOT NULL AS parsed
FROM ({_STATS_ROWS}) s GROUP BY raw_owners
"""

_TAG_SETS = f"""
SELECT app_id, fetched_at, body, json_keys(body, '$.tags') AS tag_keys
FROM api_responses
WHERE feed = 'stats' AND {_is_object('body')} AND json_type(body, '$.tags') = 'OBJECT'
  AND len(json_keys(body, '$.tags')) > 0
"""

PARSE_TAG_BATCH_SQL = f"""
SELECT app_id, unnest(tag_keys) AS tag, fetched_at FROM ({_TAG_SETS}) t
"""


def _summary_count(key: str) -> str:
    return (f"coalesce(TRY_CAST(json_extract_string(body, '$.query_summary.{key}') AS INTEGER), 0)")


_REVIEW_ROWS = f"""
SELECT app_id, total_reviews, positive_reviews, negative_reviews,
  CASE WHEN total_reviews > 0
       THEN round_even(positive_reviews::DOUBLE / total_reviews * 100.0, 2) END AS positive_pct,
  review_score_desc, fetched_at, body
FROM (
  SELECT app_id, fetched_at, body,
    {_summary_count('total_reviews')} AS total_reviews,
    {_summary_count('total_positive')} AS positive_reviews,
    {_summary_count('total_negative')} AS negative_reviews,
    json_extract_string(body, '$.query_summary.review_score_desc') AS review_score_desc
  FROM api_responses
  WHERE feed = 'reviews' AND {_is_object('body')}
    AND json_type(body, '$.success') IN {_INT_JSON}
    AND json_extract(body, '$.success')::VARCHAR = '1'
    AND json_type(body, '$.query_summary') = 'OBJECT'
    AND len(json_keys(body, '$.query_summary')) > 0) r
"""

PARSE_REVIEW_BATCH_SQL = f"""
SELECT app_id, total_reviews, positive_reviews, negative_reviews, positive_pct,
       review_score_desc, fetched_at FROM ({_REVIEW_ROWS}) r
"""


def _names(path: str) -> str:
    return (f"coalesce(list_filter(json_extract_string(hit, '{path}[*].name'), "
            f"lambda x: x IS NOT NULL), [])")


def _last_flagged(flag: str) -> str:
    return (f"json_extract_string(list_filter(json_extract(hit, '$.involved_companies[*]'), "
            f"lambda c: json_extract_string(c, '$.{flag}') = 'true')[-1], '$.company.name')")


_METADATA_ROWS = f"""
SELECT app_id, {_last_flagged('developer')} AS developer,
  {_last_flagged('publisher')} AS publisher,
  json_extract_string(hit, '$.game_engines[0].name') AS engine,
  {_names('$.genres')} AS genres, {_names('$.themes')} AS themes,
  {_names('$.game_modes')} AS game_modes,
  {_json_int('hit', '$.id', 'BIGINT')} AS external_id, fetched_at, body
FROM (SELECT app_id, fetched_at, body, json_extract(body, '$[0]') AS hit
      FROM api_responses
      WHERE feed = 'metadata' AND {_is_array('body')} AND json_array_length(body) > 0) m
"""

PARSE_METADATA_BATCH_SQL = f"""
SELECT app_id, developer, publisher, engine, genres, themes, game_modes, external_id,
       fetched_at FROM ({_METADATA_ROWS}) m
"""

PAYLOAD_PARSE_REPORT_SQL = f"""
SELECT feed, count(*) AS rows,
  count(*) FILTER (WHERE CASE WHEN feed = 'metadata' THEN {_is_array('body')}
                              ELSE {_is_object('body')} END) AS parsed,
  count(*) - count(*) FILTER (WHERE CASE WHEN feed = 'metadata' THEN {_is_array('body')}
                              ELSE {_is_object('body')} END) AS unparseable,
  count(DISTINCT app_id) AS distinct_apps, min(fetched_at) AS first_fetched,
  max(fetched_at) AS last_fetched
FROM api_responses GROUP BY feed ORDER BY feed
"""

REFETCH_CONFLICTS_SQL = """
SELECT feed, app_id, count(*) AS fetches,
  (count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END))::BIGINT
    AS distinct_bodies,
  min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM api_responses WHERE feed <> 'catalog' AND app_id IS NOT NULL
GROUP BY feed, app_id
HAVING count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) >= 2
"""

UNKNOWN_APP_RESPONSES_SQL = """
SELECT feed, count(*) AS responses,
  count(*) FILTER (WHERE g.app_id IS NULL) AS unknown_responses,
  count(DISTINCT r.app_id) FILTER (WHERE g.app_id IS NULL) AS unknown_apps
FROM api_responses r LEFT JOIN (SELECT DISTINCT app_id FROM games) g ON g.app_id = r.app_id
WHERE feed <> 'catalog' GROUP BY feed ORDER BY feed
"""

GAMES_MISSING_METADATA_SQL = """
SELECT g.app_id, g.name FROM games g
WHERE NOT EXISTS (SELECT 1 FROM game_metadata m WHERE m.app_id = g.app_id)
"""

_CATALOG_APPS = f"""
SELECT app_id, bool_or(excluded) AS excluded FROM ({CATALOG_CANDIDATES_SQL}) c GROUP BY app_id
"""

INGEST_SUMMARY_SQL = f"""
WITH apps AS ({_CATALOG_APPS}),
saved AS (SELECT DISTINCT requested_id AS app_id FROM ({STORE_ROWS}) r)
SELECT count(*) FILTER (WHERE NOT excluded) AS requested,
  count(*) FILTER (WHERE NOT excluded AND s.app_id IS NOT NULL) AS saved,
  count(*) FILTER (WHERE NOT excluded AND s.app_id IS NULL) AS ignored,
  count(*) FILTER (WHERE excluded) AS excluded
FROM apps a LEFT JOIN saved s ON s.app_id = a.app_id
"""

_WINNERS = f"""
SELECT * FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.app_id ORDER BY r.fetched_at DESC, r.body DESC)
    AS rn
  FROM ({STORE_ROWS}) r
  WHERE r.requested_id IN (SELECT app_id FROM ({_CATALOG_APPS}) c WHERE NOT excluded)) w
WHERE rn = 1
"""

LOAD_STORE_CATALOG_SQL = f"""
SELECT g.* FROM games g WHERE g.app_id NOT IN (SELECT app_id FROM ({_WINNERS}) w)
UNION ALL
SELECT app_id, name, release_date, is_indie, is_free, price_usd, metacritic_score,
  short_description, (SELECT max(fetched_at) FROM api_responses) AS collected_at
FROM ({_WINNERS}) w
"""

NEW_CATALOG_GAMES_SQL = f"""
SELECT app_id, name, release_date, is_indie, is_free, price_usd, metacritic_score,
  short_description, fetched_at
FROM ({_WINNERS}) w WHERE app_id NOT IN (SELECT app_id FROM games)
"""

STORE_PRICE_CHANGES_SQL = f"""
SELECT g.app_id, g.price_usd AS old_price, w.price_usd AS new_price,
  g.is_free AS old_is_free, w.is_free AS new_is_free, g.name AS old_name,
  w.name AS new_name, w.fetched_at
FROM games g JOIN ({_WINNERS}) w ON w.app_id = g.app_id
WHERE g.price_usd IS DISTINCT FROM w.price_usd OR g.is_free IS DISTINCT FROM w.is_free
   OR g.name IS DISTINCT FROM w.name
"""


def _first_write(rows: str, current: str, cols: str) -> str:
    return f"""
SELECT * FROM {current}
UNION ALL
SELECT {cols} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.app_id ORDER BY r.fetched_at, r.body) AS rn
  FROM ({rows}) r
  WHERE r.app_id IN (SELECT app_id FROM games)
    AND r.app_id NOT IN (SELECT app_id FROM {current})) x
WHERE rn = 1
"""


REFRESH_FINANCIALS_SQL = _first_write(
    _STATS_ROWS, "game_financials",
    "app_id, owners_min, owners_max, average_playtime, median_playtime, peak_ccu")

REFRESH_REVIEWS_SQL = _first_write(
    _REVIEW_ROWS, "game_reviews",
    "app_id, total_reviews, positive_reviews, negative_reviews, positive_pct, review_score_desc")

FILL_MISSING_METADATA_SQL = _first_write(
    _METADATA_ROWS, "game_metadata",
    "app_id, developer, publisher, engine, genres, themes, game_modes, external_id")

REFRESH_TAGS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT t.*, row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, body DESC) AS rn
    FROM ({_TAG_SETS}) t WHERE app_id IN (SELECT app_id FROM games)) x WHERE rn = 1)
SELECT DISTINCT * FROM (
  SELECT app_id, tag FROM game_tags WHERE app_id NOT IN (SELECT app_id FROM latest)
  UNION ALL
  SELECT app_id, unnest(tag_keys) AS tag FROM latest) u
"""

APPEND_CCU_BATCH_SQL = f"""
SELECT app_id, ccu, collected_at FROM ccu_snapshots
UNION ALL
SELECT app_id, {_json_int('body', '$.response.player_count')} AS ccu, fetched_at AS collected_at
FROM api_responses
WHERE feed = 'ccu' AND {_is_object('body')} AND app_id IN (SELECT app_id FROM games)
  AND json_type(body, '$.response.result') IN {_INT_JSON}
  AND json_extract(body, '$.response.result')::VARCHAR = '1'
  AND {_json_int('body', '$.response.player_count')} IS NOT NULL
"""

MATCH_METADATA_BY_NAME_SQL = f"""
WITH hits AS (
  SELECT unnest(json_extract(body, '$[*]')) AS hit FROM api_responses
  WHERE feed = 'metadata' AND {_is_array('body')}),
records AS (
  SELECT {_json_int('hit', '$.id', 'BIGINT')} AS external_id,
         json_extract_string(hit, '$.name') AS record_name FROM hits),
best AS (
  SELECT lower(trim(record_name)) AS form, arg_min(external_id, external_id) AS external_id,
         arg_min(record_name, (external_id, record_name)) AS record_name
  FROM records WHERE external_id IS NOT NULL AND record_name IS NOT NULL GROUP BY 1)
SELECT g.app_id, b.external_id, b.record_name
FROM games g JOIN best b ON b.form = lower(trim(g.name)) WHERE g.name IS NOT NULL
"""

EXCLUDED_NAME_TERMS_SQL = f"""
WITH terms(pos, term) AS (VALUES {", ".join(
    f"({i}, '{t}')" for i, t in enumerate(config.EXCLUDED_NAME_TERMS))}),
hits AS (SELECT c.app_id, t.term FROM ({CATALOG_CANDIDATES_SQL}) c
         JOIN terms t ON contains(lower(c.name), t.term)),
app_terms AS (SELECT app_id, count(DISTINCT term) AS n FROM hits GROUP BY app_id)
SELECT t.term,
  (SELECT count(DISTINCT app_id) FROM hits h WHERE h.term = t.term) AS apps,
  (SELECT count(DISTINCT h.app_id) FROM hits h JOIN app_terms a ON a.app_id = h.app_id
   WHERE h.term = t.term AND a.n = 1) AS sole_apps,
  (SELECT count(*) FROM hits h WHERE h.term = t.term) AS listings
FROM terms t ORDER BY t.pos
"""
