"""Market questions on small hand-worked tables."""

from datetime import date, datetime, timezone

import pytest

from ludex.operators import market as M


@pytest.fixture(scope="module")
def store(spark):
    """Four made-up games: 1 and 2 by the same studio, 3 free, 4 without metadata."""
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "games": frame([(1, date(2019, 1, 1), True, 10.0), (2, date(2023, 1, 1), False, 20.0),
                        (3, date(2023, 5, 1), True, 0.0), (4, date(2024, 5, 1), True, 5.0)],
                       "app_id long, release_date date, is_indie boolean, price_usd double"),
        "metadata": frame([(1, " Acme ", "Big", "Unity", ["RPG", "RPG", None]),
                           (2, "ACME", None, "Unity", ["RPG"]), (3, "", "big", " ", [])],
                          "app_id long, developer string, publisher string, engine string, "
                          "genres array<string>"),
        "reviews": frame([(1, 99, 80.0), (2, 100, 90.0), (3, 0, None)],
                         "app_id long, total_reviews int, positive_pct double"),
        "financials": frame([(1, 8000, 9000), (2, 6000, 7000), (3, 10, 20)],
                            "app_id long, owners_min long, owners_max long"),
        "tags": frame([(1, "Indie"), (2, "Indie"), (2, "Action"), (4, "Action")],
                      "app_id long, tag string"),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_developer_stats(store):
    args = [store[t] for t in ("metadata", "games", "reviews", "financials", "tags")]
    assert rows(M.developer_stats(*args)) == [
        ("developer", "acme", 2, 85.0, 7000.0, 0.5), ("publisher", "big", 2, 80.0, 4005.0, 1.0)]
    assert rows(M.developer_stats(*args, tag="Action")) == [
        ("developer", "acme", 1, 90.0, 6000.0, 0.0)]


def test_engine_share(spark, store):
    complexity = spark.createDataFrame([(1, 4.0), (2, 6.0)], "app_id long, complexity_score double")
    assert rows(M.engine_share(store["metadata"], store["games"], store["reviews"], complexity)) == [
        ("Unity", 2019, 1, 1.0, 80.0, 4.0), ("Unity", 2023, 1, 1.0, 90.0, 6.0)]


def test_genre_gaps(spark, store):
    niches = spark.createDataFrame([(87.0,)], "benchmark_rating double")
    assert rows(M.genre_gaps(store["metadata"], store["tags"], store["games"], store["reviews"],
                             niches)) == [("RPG", "Action", 1, 90.0, 87.0, True),
                                          ("RPG", "Indie", 2, 85.0, 87.0, False)]


def test_indie_genre_revenue(spark, store):
    features = spark.createDataFrame([(1, 100.0, 2.0, 3.0), (2, 500.0, 5.0, 3.0)],
                                     "app_id long, revenue_estimate double, "
                                     "revenue_per_review double, complexity_score double")
    assert rows(M.indie_genre_revenue(features, store["games"], store["metadata"])) == [
        ("RPG", 1, 100.0, 100.0, 2.0)]


def test_tag_growth(store):
    assert rows(M.tag_growth(store["tags"], store["games"])) == [
        ("Action", 0, 2, 0.0, 1.0, None), ("Indie", 1, 1, 1.0, 0.5, 0.5)]


def test_owner_estimate_check(store):
    assert rows(M.owner_estimate_check(store["reviews"], store["financials"])) == [
        (1, 99, 8000, 9000, 6930, 7920, "too_high"), (2, 100, 6000, 7000, 5000, 6000, "agrees")]


def test_weekly_retention(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour, tzinfo=timezone.utc)

    readings = [(1, 10, at(1)), (1, 10, at(1)), (1, 30, at(7, 23)), (1, 10, at(8)), (2, 0, at(3))]
    found = M.ccu_weekly_retention(spark.createDataFrame(
        readings, "app_id long, ccu int, collected_at timestamp"))
    assert rows(found) == [(1, date(2024, 1, 1), 2, 20.0, 1.0, False),
                           (1, date(2024, 1, 8), 1, 10.0, 0.5, True),
                           (2, date(2024, 1, 1), 1, 0.0, None, True)]
