"""Table schemas and the explicit schemas landed response bodies are read with."""

from __future__ import annotations

from pyspark.sql import types as T

GAMES = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("is_indie", T.BooleanType()),
    T.StructField("is_free", T.BooleanType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("metacritic_score", T.IntegerType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

GAME_FINANCIALS = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("owners_min", T.LongType()),
    T.StructField("owners_max", T.LongType()),
    T.StructField("average_playtime", T.IntegerType()),
    T.StructField("median_playtime", T.IntegerType()),
    T.StructField("peak_ccu", T.IntegerType()),
])

GAME_REVIEWS = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("total_reviews", T.IntegerType()),
    T.StructField("positive_reviews", T.IntegerType()),
    T.StructField("negative_reviews", T.IntegerType()),
    T.StructField("positive_pct", T.DoubleType()),
    T.StructField("review_score_desc", T.StringType()),
])

GAME_TAGS = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

GAME_METADATA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("themes", T.ArrayType(T.StringType())),
    T.StructField("game_modes", T.ArrayType(T.StringType())),
    T.StructField("external_id", T.LongType()),
])

CCU_SNAPSHOTS = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("ccu", T.IntegerType()),
    T.StructField("collected_at", T.TimestampType()),
])

OPPORTUNITY_SCORES = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("is_indie", T.BooleanType()),
    T.StructField("is_free", T.BooleanType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("owners_min", T.LongType()),
    T.StructField("total_reviews", T.IntegerType()),
    T.StructField("positive_pct", T.DoubleType()),
    T.StructField("revenue_estimate", T.DoubleType()),
    T.StructField("revenue_per_review", T.DoubleType()),
    T.StructField("ccu_to_owners_ratio", T.DoubleType()),
    T.StructField("complexity_score", T.DoubleType()),
    T.StructField("opportunity_score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("collected_at", T.TimestampType()),
])

API_RESPONSES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "games": GAMES,
    "game_financials": GAME_FINANCIALS,
    "game_reviews": GAME_REVIEWS,
    "game_tags": GAME_TAGS,
    "game_metadata": GAME_METADATA,
    "ccu_snapshots": CCU_SNAPSHOTS,
    "opportunity_scores": OPPORTUNITY_SCORES,
    "api_responses": API_RESPONSES,
}

# The six base tables, in load order; scores are derived from them.
BASE_TABLES = (
    "games", "game_financials", "game_reviews", "game_tags",
    "game_metadata", "ccu_snapshots",
)

# Keys of the keyed tables; ccu_snapshots is append-only and has none.
TABLE_KEYS = {
    "games": ("app_id",),
    "game_financials": ("app_id",),
    "game_reviews": ("app_id",),
    "game_tags": ("app_id", "tag"),
    "game_metadata": ("app_id",),
    "opportunity_scores": ("app_id",),
}

# ---- bodies of landed responses, one schema per feed ----------------------

# Elements of lists and maps are read as their JSON text and decoded one by one,
# so that a malformed element costs only itself.

CATALOG_BODY = "map<string,string>"

STORE_ENTRY = (
    "struct<success:boolean,data:struct<type:string,name:string,"
    "store_appid:bigint,is_free:boolean,short_description:string,"
    "release_date:struct<date:string>,price_overview:string,"
    "metacritic:struct<score:int>,"
    "categories:array<string>,genres:array<string>>>"
)
STORE_BODY = f"map<string,{STORE_ENTRY}>"

# Tag votes are read as text: only the keys matter.
STATS_BODY = (
    "struct<owners:string,average_forever:int,median_forever:int,ccu:int,"
    "tags:map<string,string>>"
)

# The summary is read as a map so that an empty object can be told apart.
REVIEWS_BODY = "struct<success:int,query_summary:map<string,string>>"

CCU_BODY = "struct<response:struct<result:int,player_count:int>>"

METADATA_HIT = (
    "struct<id:bigint,name:string,genres:array<string>,themes:array<string>,"
    "game_modes:array<string>,game_engines:array<string>,"
    "involved_companies:array<string>>"
)
METADATA_BODY = "array<string>"

FEEDS = ("catalog", "store", "stats", "reviews", "ccu", "metadata")
