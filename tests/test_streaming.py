"""Streams over landed files: exactly once across a stop and a restart."""

from __future__ import annotations

import duckdb

from ludex.plans.common import tables
from ludex.plans.refresh import committed_batches
from ludex.streaming import ccu, refresh
from tests.conftest import data_root, duck, rows_of_spark

READINGS_SQL = """
SELECT app_id, TRY_CAST(json_extract(body, '$.response.player_count') AS INTEGER) AS ccu,
       fetched_at AS collected_at
FROM api_responses
WHERE feed = 'ccu' AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.response.result') IN ('BIGINT', 'UBIGINT')
  AND json_extract(body, '$.response.result')::VARCHAR = '1'
  AND json_type(body, '$.response.player_count') IN ('BIGINT', 'UBIGINT')
"""


def _land_in_two_files(src: str, landing) -> None:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    view = f"read_parquet('{src}/api_responses.parquet')"
    cut = con.sql(f"SELECT quantile_disc(fetched_at, 0.5) FROM {view}").fetchall()[0][0]
    landing.mkdir()
    con.execute(f"COPY (SELECT * FROM {view} WHERE fetched_at < '{cut}') "
                f"TO '{landing}/batch-1.parquet' (FORMAT parquet)")
    return con, view, cut


def _land_second(con, view, cut, landing):
    con.execute(f"COPY (SELECT * FROM {view} WHERE fetched_at >= '{cut}') "
                f"TO '{landing}/batch-2.parquet' (FORMAT parquet)")


def test_snapshot_stream_exactly_once_across_restart(spark, tmp_path):
    src = f"{data_root()}/sf0.01"
    landing = tmp_path / "landing"
    con, view, cut = _land_in_two_files(src, landing)
    games = tables(spark, src, "games")[0]
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        ccu.start_ccu_snapshot_stream(spark, str(landing), games, sink, ckpt,
                                      file_name="batch-*.parquet").awaitTermination()

    run()
    first = ccu.read_snapshot_sink(spark, sink).count()
    _land_second(con, view, cut, landing)
    run()
    run()
    got = sorted(rows_of_spark(ccu.read_snapshot_sink(spark, sink)))
    want_sql = f"SELECT * FROM ({READINGS_SQL}) r WHERE app_id IN (SELECT app_id FROM games)"
    want = sorted(tuple(r) for r in duck(src).sql(want_sql).fetchall())
    want = sorted(rows_of_spark(spark.createDataFrame(want, "app_id bigint, ccu int, collected_at timestamp")))
    assert 0 < first < len(got)
    assert got == want


def test_hourly_peak_stream_exactly_once_across_restart(spark, tmp_path):
    src = f"{data_root()}/sf0.01"
    landing = tmp_path / "landing"
    con, view, cut = _land_in_two_files(src, landing)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        ccu.start_hourly_peak_stream(spark, str(landing), sink, ckpt,
                                     file_name="batch-*.parquet").awaitTermination()

    run()
    _land_second(con, view, cut, landing)
    run()
    run()
    got = sorted(rows_of_spark(ccu.read_hourly_peaks(spark, sink)))
    want_sql = f"""
        SELECT app_id, time_bucket(INTERVAL 1 HOUR, collected_at) AS window_start,
               count(*) AS readings, max(ccu) AS max_ccu, min(ccu) AS min_ccu
        FROM ({READINGS_SQL}) r GROUP BY 1, 2"""
    want = duck(src).sql(want_sql).fetchall()
    want = sorted(rows_of_spark(spark.createDataFrame(
        want, "app_id bigint, window_start timestamp, readings bigint, max_ccu int, min_ccu int")))
    assert got == want


def test_refresh_stream_applies_each_batch_once(spark, tmp_path):
    src = f"{data_root()}/sf0.001"
    landing = tmp_path / "landing"
    con, view, cut = _land_in_two_files(src, landing)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def run():
        refresh.start_refresh_stream(spark, src, str(landing), state, ckpt,
                                     file_name="batch-*.parquet").awaitTermination()

    run()
    _land_second(con, view, cut, landing)
    run()
    run()
    done = committed_batches(spark, state)
    assert sorted(done) == [0, 1]
    final = refresh.current_state(spark, src, state)
    scores = final["opportunity_scores"]
    assert scores.count() == scores.select("app_id").distinct().count()
    snapshots = final["ccu_snapshots"].count()
    base = duck(src).sql("SELECT count(*) FROM ccu_snapshots").fetchall()[0][0]
    added = duck(src).sql(f"SELECT count(*) FROM ({READINGS_SQL}) r "
                          "WHERE app_id IN (SELECT app_id FROM games)").fetchall()[0][0]
    assert snapshots >= base + added


def test_compaction_keeps_the_hourly_result(spark, tmp_path):
    src = f"{data_root()}/sf0.01"
    landing = tmp_path / "landing"
    con, view, cut = _land_in_two_files(src, landing)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        ccu.start_hourly_peak_stream(spark, str(landing), sink, ckpt,
                                     file_name="batch-*.parquet").awaitTermination()

    run()
    before = sorted(rows_of_spark(ccu.read_hourly_peaks(spark, sink)))
    assert ccu.compact_hourly_peaks(spark, sink) == 0
    assert sorted(rows_of_spark(ccu.read_hourly_peaks(spark, sink))) == before
    _land_second(con, view, cut, landing)
    run()
    after_stream = sorted(rows_of_spark(ccu.read_hourly_peaks(spark, sink)))
    assert ccu.compact_hourly_peaks(spark, sink) == 1
    assert ccu.compact_hourly_peaks(spark, sink) == 1
    assert sorted(rows_of_spark(ccu.read_hourly_peaks(spark, sink))) == after_stream
    assert len(after_stream) > len(before)


def test_refresh_stream_equals_batch_refreshes(spark, tmp_path):
    """Streaming two landed files gives the tables of two batch refreshes."""
    from pyspark.sql import functions as F

    from ludex import schemas
    from ludex.plans.refresh import STATE_TABLES, apply_batch
    from ludex.sources.tables import conform

    src = f"{data_root()}/sf0.001"
    landing = tmp_path / "landing"
    con, view, cut = _land_in_two_files(src, landing)
    _land_second(con, view, cut, landing)
    state_dir, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    # Each file becomes its own micro-batch.
    q = (refresh.stream_responses(spark, str(landing), "batch-*.parquet", max_files_per_trigger=1)
         .writeStream.foreachBatch(refresh._apply(spark, src, state_dir, refresh.DEFAULT_SCORING))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = refresh.current_state(spark, src, state_dir)

    state = dict(zip(STATE_TABLES, tables(spark, src, *STATE_TABLES)))
    for i, name in enumerate(["batch-1.parquet", "batch-2.parquet"]):
        batch = conform(spark.read.parquet(str(landing / name)), "api_responses")
        as_of = F.lit(batch.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
        state = apply_batch(state, batch, as_of, str(tmp_path / f"batch{i}"))
    for name in STATE_TABLES:
        cols = schemas.TABLES[name].fieldNames()
        a = streamed[name].select(*cols)
        b = state[name].select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
