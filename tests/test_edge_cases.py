"""Edge cases of decoding, write rules, reports and scoring on small made-up rows.

All names, ids and bodies below are invented for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ludex import config, schemas
from ludex.functions import formatting as fmt
from ludex.functions import parsing
from ludex.operators import ingest, merge, normalize, reports, scoring

T0 = datetime(2026, 7, 1, 12, 0, 0)


def responses(spark, rows):
    """rows: (feed, app_id, page, fetched_at, body)."""
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def store_body(app_id, **data):
    base = {"type": "game", "name": "Made Up", "store_appid": app_id}
    base.update(data)
    return json.dumps({str(app_id): {"success": True, "data": base}})


def test_name_exclusion_is_a_substring_test(spark):
    body = json.dumps({"1": {"name": "Ghost Town"}, "2": {"name": "Demon Hill"},
                       "3": {"name": "Star DLC"}, "4": {"name": "Star Farm"},
                       "5": {"name": None}, "x7": {"name": "Bad Key"},
                       "8\n": {"name": "Line Break Key"}})
    rows = normalize.catalog_candidates(responses(spark, [("catalog", None, 0, T0, body)]))
    got = {r.app_id: (r.name, r.excluded) for r in rows.collect()}
    assert got == {1: ("Ghost Town", True), 2: ("Demon Hill", True), 3: ("Star DLC", True),
                   4: ("Star Farm", False), 5: ("", False)}


def test_store_gating(spark):
    rows = [
        ("store", 1, None, T0, json.dumps({"1": {"success": False}})),
        ("store", 2, None, T0, store_body(2, type="dlc")),
        ("store", 3, None, T0, store_body(4)),
        ("store", 5, None, T0, "<html>error</html>"),
        ("store", 6, None, T0, store_body(6)),
        ("store", 7, None, T0, store_body(8)[:-3]),
    ]
    got = normalize.parse_store_batch(responses(spark, rows)).collect()
    assert [(r.app_id, r.is_free) for r in got] == [(6, False)]


@pytest.mark.parametrize("text,expected", [
    ("21 Aug, 2023", date(2023, 8, 21)), ("Aug 21, 2023", date(2023, 8, 21)),
    ("2023", date(2023, 1, 1)), ("8 Feb,  2018", date(2018, 2, 8)),
    ("", None), ("Aug 2023", None), ("Q1 2024", None), ("31 Feb, 2023", None),
    ("21 August, 2023", None), ("0000", None), ("Coming soon", None), (None, None),
    ("2018\n", None), ("8 feb, 2018", date(2018, 2, 8)),
])
def test_release_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.release_date_from_text(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("overview,expected", [
    ('{"final": 1999}', 19.99), (None, 0.0), ('{"initial": 5}', 0.0), ("{}", 0.0),
    ('{"final": null}', None), ('{"final": "1999"}', None),
])
def test_prices(spark, overview, expected):
    df = spark.createDataFrame([(overview,)], "o string")
    got = df.select(parsing.price_from_overview(F.col("o"))).first()[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_indie_flag(spark):
    rows = [
        ("store", 1, None, T0, store_body(1, genres=[{"description": "INDIE"}])),
        ("store", 2, None, T0, store_body(2, genres=[{"description": "Indie Rock"}])),
        ("store", 3, None, T0, store_body(3)),
    ]
    got = {r.app_id: r.is_indie for r in normalize.parse_store_batch(responses(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: False}


@pytest.mark.parametrize("text,expected", [
    ("1,000,000 .. 2,000,000", (1000000, 2000000)), ("0 .. 20,000", (0, 20000)),
    ("20,000", (None, None)), ("10 .. x", (None, None)), ("", (None, None)),
    (None, (None, None)),
])
def test_owner_ranges(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    lo, hi = parsing.owner_bounds(F.col("t"))
    assert tuple(df.select(lo, hi).first()) == expected


def test_review_rounding_and_gates(spark):
    def body(pos, total, success=1):
        return json.dumps({"success": success, "query_summary": {
            "total_positive": pos, "total_reviews": total, "review_score_desc": "x"}})
    rows = [("reviews", 1, None, T0, body(2, 3)), ("reviews", 2, None, T0, body(1, 32)),
            ("reviews", 3, None, T0, body(0, 0)), ("reviews", 4, None, T0, body(1, 2, 2)),
            ("reviews", 5, None, T0, json.dumps({"success": 1, "query_summary": {}}))]
    got = {r.app_id: (r.positive_pct, r.negative_reviews)
           for r in normalize.parse_review_batch(responses(spark, rows)).collect()}
    assert got == {1: (66.67, 0), 2: (3.12, 0), 3: (None, 0)}


def test_ccu_readings(spark):
    rows = [("ccu", 1, None, T0, '{"response": {"player_count": 0, "result": 1}}'),
            ("ccu", 2, None, T0, '{"response": {"result": 42}}'),
            ("ccu", 3, None, T0, "null")]
    got = [(r.app_id, r.ccu) for r in normalize.parse_ccu_batch(responses(spark, rows)).collect()]
    assert got == [(1, 0)]


def test_metadata_roles(spark):
    hit = {"id": 9, "name": "Made Up", "genres": [{"name": "RPG"}, {"id": 3}],
           "game_engines": [{"name": "E1"}, {"name": "E2"}],
           "involved_companies": [
               {"company": {"name": "A"}, "developer": True, "publisher": False},
               {"company": {"name": "B"}, "developer": True, "publisher": True},
               {"company": {}, "developer": False, "publisher": True}]}
    rows = [("metadata", 1, None, T0, json.dumps([hit, {"id": 10}])),
            ("metadata", 2, None, T0, "[]"),
            ("metadata", 3, None, T0, json.dumps({"id": 11}))]
    got = normalize.parse_metadata_batch(responses(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.engine, r.developer, r.publisher, r.genres, r.themes, r.external_id) == \
        ("E1", "B", None, ["RPG"], [], 9)


def test_first_write_wins_and_empty_tags_keep_old(spark):
    games = spark.createDataFrame([(1,), (2,)], "app_id bigint")
    current_tags = spark.createDataFrame([(1, "Old"), (2, "Keep")], "app_id bigint, tag string")
    later = datetime(2026, 7, 2)
    stats = [("stats", 1, None, T0, json.dumps({"owners": "0 .. 20,000", "tags": {"A": 5}})),
             ("stats", 1, None, later, json.dumps({"owners": "20,000 .. 50,000",
                                                   "tags": {"B": 1, "C": 2}})),
             ("stats", 2, None, later, json.dumps({"owners": "1 .. 2", "tags": []})),
             ("stats", 3, None, T0, json.dumps({"owners": "1 .. 2", "tags": {"Z": 1}}))]
    resp = responses(spark, stats)
    tags = ingest.refresh_tags(current_tags, games, resp)
    assert sorted(tuple(r) for r in tags.collect()) == [(1, "B"), (1, "C"), (2, "Keep")]
    empty_fin = spark.createDataFrame([], schemas.GAME_FINANCIALS)
    fin = ingest.refresh_financials(empty_fin, games, resp)
    assert sorted((r.app_id, r.owners_min) for r in fin.collect()) == [(1, 0), (2, 1)]
    again = ingest.refresh_financials(fin, games, resp)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in fin.collect())


def test_partial_upsert_keeps_stored_facts(spark):
    stored = spark.createDataFrame([(1, 9.99, 50.0, 3, T0)],
                                   "app_id bigint, price_usd double, opportunity_score double, "
                                   "rank int, collected_at timestamp")
    fresh = spark.createDataFrame([(1, 19.99, 80.0, 1, T0), (2, 5.0, 10.0, 2, T0)],
                                  stored.schema)
    as_of = F.lit(datetime(2026, 8, 1)).cast("timestamp")
    out = merge.upsert_columns(stored, fresh, ["app_id"], ("opportunity_score", "rank"), as_of)
    got = {r.app_id: tuple(r)[1:] for r in out.collect()}
    assert got == {1: (9.99, 80.0, 1, datetime(2026, 8, 1)), 2: (5.0, 10.0, 2, T0)}


def test_tag_filter_is_a_substring_test(spark):
    ranked = spark.createDataFrame(
        [(1, 1, "a", 9.0, 1.0, 90.0, 3.0, 50.0, True, "JRPG"),
         (2, 2, "b", 9.0, 1.0, 90.0, 3.0, 40.0, False, "Action")],
        "app_id bigint, rank int, name string, price_usd double, revenue_estimate double, "
        "positive_pct double, complexity_score double, opportunity_score double, "
        "is_indie boolean, tags string")
    page = reports.ranking_page(ranked, config.RankingFilter(tags=("RPG",)))
    assert [(r.app_id, r.total_matches) for r in page.collect()] == [(1, 1)]


def test_price_bands_and_empty_band(spark):
    df = spark.createDataFrame([(p,) for p in (0.0, 5.0, 5.01, 40.0, 40.01)], "p double")
    got = [r[0] for r in df.select(reports.band_label(F.col("p"))).collect()]
    assert got == ["Free to Play", "Up to $5", "$5 - $10", "$20 - $40", "Over $40"]
    banded = spark.createDataFrame([(1, "Up to $5", 10, 90.0, 5)],
                                   "app_id bigint, price_band string, owners_min bigint, "
                                   "positive_pct double, total_reviews int")
    summary = reports.price_band_summary(banded).collect()
    assert [r.band_order for r in summary] == [1, 2, 3, 4, 5, 6]
    assert summary[0].game_count is None and summary[1].game_count == 1


def test_niche_cutoff_interpolates(spark):
    niches = spark.createDataFrame(
        [(f"t{i}", n, 1.0, 1.0, 50.0, 1.0, 40.0) for i, n in enumerate([10, 12, 20, 40, 100])],
        "tag string, game_count bigint, avg_price double, avg_owners double, "
        "avg_rating double, avg_playtime double, benchmark_rating double")
    out = reports.ideal_niches(niches).collect()
    assert all(r.cutoff == pytest.approx(15.2) for r in out)
    assert [r.tag for r in out] == ["t0", "t1"]


def test_revenue_text(spark):
    df = spark.createDataFrame([(950.0,), (2500.0,), (999999.0,), (1250000.0,)], "x double")
    got = [r[0] for r in df.select(fmt.revenue_text(F.col("x"))).collect()]
    assert got == ["$950", "$2K", "$1000K", "$1.25M"]


def test_worked_scoring_example(spark):
    """The worked example: eleven games, five scored, in a known order."""
    games = spark.createDataFrame(
        [(i, f"G{i}", None, False, p == 0, p, None, None, T0) for i, p in [
            (1, 10.0), (2, 20.0), (3, 3.0), (4, 40.0), (5, 10.0), (6, 2.99), (7, 15.0),
            (8, 15.0), (9, 0.0), (10, None), (11, 15.0)]], schemas.GAMES)
    fin = spark.createDataFrame(
        [(i, o, 2 * o + 20000, 0, 0, c) for i, o, c in [
            (1, 20000, 100), (2, 100000, 2000), (3, 0, 5), (4, 1000000, 10000), (6, 20000, 1),
            (7, 20000, 1), (8, 20000, 1), (9, 500000, 900), (10, 20000, 1), (11, 20000, 1)]],
        schemas.GAME_FINANCIALS)
    rev = spark.createDataFrame(
        [(i, t, 0, 0, p, None) for i, t, p in [
            (1, 100, 90.0), (2, 2000, 80.0), (3, 10, 50.0), (4, 10000, 70.0), (5, 50, 100.0),
            (6, 100, 90.0), (7, 9, 100.0), (8, 100, 90.0), (9, 1000, 60.0), (10, 100, 90.0)]],
        schemas.GAME_REVIEWS)
    tag_rows = {1: ["Puzzle", "2D"], 2: ["Action RPG", "Cozy"],
                4: ["MMO", "Open World", "Sandbox", "Casual"],
                5: ["Puzzle", "2D", "Casual", "Cute", "Anime", "Arcade", "Runner", "Relaxing",
                    "Minimalist"], 8: ["Puzzle", "Nudity"]}
    tags = spark.createDataFrame([(i, t) for i, ts in tag_rows.items() for t in ts],
                                 schemas.GAME_TAGS)
    scored = scoring.scored_games(games, fin, rev, tags)
    ranked = scoring.rank_scored(scored, F.lit(T0)).orderBy("rank").collect()
    assert [r.app_id for r in ranked] == [5, 1, 2, 4, 3]
    expected = {5: (0.0, 0.0, 1.0, 100.0), 1: (70000.0, 0.005, 4.0, 38.75),
                2: (700000.0, 0.02, 5.5, 29.090909), 4: (14000000.0, 0.01, 10.0, 19.0),
                3: (0.0, 0.0, 5.0, 0.0)}
    for r in ranked:
        rev_e, ratio, cx, score = expected[r.app_id]
        assert r.revenue_estimate == pytest.approx(rev_e)
        assert r.ccu_to_owners_ratio == pytest.approx(ratio)
        assert r.complexity_score == cx
        assert r.opportunity_score == pytest.approx(score, abs=1e-5)


def test_exclude_by_name_keeps_unnamed_rows(spark):
    df = spark.createDataFrame([(1, "Ghost Town"), (2, "Star Farm"), (3, None),
                                (4, "Mega Bundle")], "app_id bigint, name string")
    assert [r.app_id for r in normalize.exclude_by_name(df).collect()] == [2, 3]


def test_read_payloads_of_one_feed(spark):
    from ludex.sources.payloads import read_payloads
    from tests.conftest import data_root, duck
    d = f"{data_root()}/sf0.001"
    got = read_payloads(spark, d, "ccu")
    assert got.columns == ["app_id", "page", "fetched_at", "body"]
    want = duck(d).sql("SELECT count(*) FROM api_responses WHERE feed = 'ccu'").fetchall()[0][0]
    assert got.count() == want
    with pytest.raises(ValueError):
        read_payloads(spark, d, "prices")


def test_empty_tables_give_empty_results(spark):
    empty = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in schemas.TABLES}
    scored = scoring.scored_games(empty["games"], empty["game_financials"],
                                  empty["game_reviews"], empty["game_tags"])
    assert scoring.rank_scored(scored, F.lit(T0)).count() == 0
    stats = reports.tag_stats(empty["game_tags"], empty["games"], empty["game_financials"],
                              empty["game_reviews"])
    assert reports.ideal_niches(reports.niche_map(stats)).count() == 0
    banded = reports.price_bands(empty["games"], empty["game_financials"], empty["game_reviews"])
    summary = reports.price_band_summary(banded).collect()
    assert len(summary) == 6 and all(r.game_count is None for r in summary)
    kpis = reports.market_kpis(empty["games"], empty["game_tags"]).first()
    assert (kpis.total_games, kpis.avg_price, kpis.tag_rows) == (0, None, 0)


def _python_release_date(text):
    """Plain-Python statement of the rule: collapse spaces, try the layouts."""
    import re as _re
    from datetime import datetime as _dt
    if text is None:
        return None
    t = _re.sub(" +", " ", text)
    for fmt in ("%d %b, %Y", "%b %d, %Y", "%Y"):
        try:
            if t != t.strip():
                return None
            return _dt.strptime(t, fmt).date()
        except ValueError:
            continue
    return None


def test_release_dates_match_python_on_generated_texts(spark):
    """Generated texts (made up for the test) against Python's strptime."""
    import random
    rnd = random.Random(7)
    months = ["Jan", "feb", "MAR", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov",
              "Dec", "Sept", "Foo", "February", "Ma"]

    def day():
        return rnd.choice([str(rnd.randint(0, 39)), f"{rnd.randint(0, 9):02d}"])

    def year():
        return rnd.choice([f"{rnd.randint(0, 2999):04d}", str(rnd.randint(0, 99)), "20188"])

    def sp():
        return rnd.choice([" ", " ", "  "])

    layouts = [
        lambda: f"{day()}{sp()}{rnd.choice(months)},{sp()}{year()}",
        lambda: f"{rnd.choice(months)}{sp()}{day()},{sp()}{year()}",
        lambda: year(),
        lambda: f"{rnd.choice(months)}{sp()}{year()}",
        lambda: f"Q{rnd.randint(1, 4)} {year()}",
        lambda: f"{day()} {rnd.choice(months)} {year()}",
    ]
    texts = [rnd.choice(layouts)() for _ in range(4000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parsing.release_date_from_text(F.col("t")).alias("d")).collect()
    mismatches = [(r.t, r.d, _python_release_date(r.t)) for r in got
                  if r.d != _python_release_date(r.t)]
    assert not mismatches, mismatches[:10]
    assert sum(1 for r in got if r.d is not None) > 300


def test_positive_share_rounds_like_python(spark):
    """Every pair positive <= total <= 400 rounds as Python's round(x, 2)."""
    import json as _json
    pairs = [(p, t) for t in range(1, 401) for p in range(0, t + 1)]
    rows = [("reviews", i, None, T0, _json.dumps(
        {"success": 1, "query_summary": {"total_positive": p, "total_reviews": t}}))
        for i, (p, t) in enumerate(pairs)]
    got = {r.app_id: r.positive_pct
           for r in normalize.parse_review_batch(responses(spark, rows)).collect()}
    bad = [(p, t, got[i]) for i, (p, t) in enumerate(pairs) if got[i] != round(p / t * 100, 2)]
    assert not bad, bad[:10]


def test_display_text_matches_python_formatting(spark):
    """Generated values, exact halves included, against Python's format()."""
    import random
    rnd = random.Random(11)
    values = [0.125, 91.25, 2.5, 3.5, 0.005, 1234567.5, 999999.0, 1000.0, 999.5]
    values += [round(rnd.uniform(0, 100), rnd.randint(0, 4)) for _ in range(1500)]
    values += [rnd.randint(0, 40) / 8 for _ in range(300)]
    values += [rnd.uniform(0, 5e7) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", fmt.price_text(F.col("x")).alias("price"),
                    fmt.percent_text(F.col("x")).alias("pct"),
                    fmt.score_text(F.col("x")).alias("score"),
                    fmt.owners_text(F.col("x")).alias("owners"),
                    fmt.revenue_text(F.col("x")).alias("revenue")).collect()

    def revenue(x):
        if x >= 1_000_000:
            return f"${x / 1_000_000:.2f}M"
        if x >= 1_000:
            return f"${x / 1_000:.0f}K"
        return f"${x:.0f}"

    for r in got:
        x = r.x
        assert (r.price, r.pct, r.score, r.owners, r.revenue) == (
            f"${x:.2f}", f"{x:.1f}%", f"{x:.1f}", f"{x:,.0f}", revenue(x)), x


def test_owner_ranges_match_a_plain_python_rule(spark):
    """Generated owner texts (made up for the test) against a plain rule."""
    import random
    rnd = random.Random(5)

    def num():
        n = rnd.randint(0, 5_000_000)
        return rnd.choice([f"{n:,}", str(n), f" {n:,} ", "x", "", "-20", "1 000"])

    texts = [rnd.choice([f"{num()}..{num()}", f"{num()} .. {num()}", num(),
                         f"{num()} .. {num()} .. {num()}", "...", ".."]) for _ in range(3000)]
    texts.append(None)

    def rule(t):
        if t is None:
            return (None, None)
        parts = t.split("..")
        if len(parts) < 2:
            return (None, None)
        try:
            lo, hi = (int(p.replace(",", "").replace(" ", "")) for p in parts[:2])
        except ValueError:
            return (None, None)
        return (lo, hi)

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    lo, hi = parsing.owner_bounds(F.col("t"))
    for r in df.select("t", lo.alias("lo"), hi.alias("hi")).collect():
        assert (r.lo, r.hi) == rule(r.t), r.t
