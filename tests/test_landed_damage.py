"""Damaged or unusually stored responses cost only themselves. All bodies are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ludex import schemas
from ludex.operators import hygiene, normalize
from ludex.plans import ingest, reports
from ludex.streaming import ccu

NOW = datetime(2025, 1, 1)


def landed(spark, feed, *bodies):
    return spark.createDataFrame([(feed, 7, None, NOW, b) for b in bodies], schemas.API_RESPONSES)


def test_bad_catalog_entry_keeps_the_page(spark):
    found = normalize.catalog_candidates(landed(spark, "catalog", '{"1":{"name":"A"},"2":"x"}'))
    assert sorted((r.app_id, r.name) for r in found.collect()) == [(1, "A"), (2, "")]


def test_bad_list_elements_are_skipped(spark):
    hits = '[{"id":5,"name":"G","genres":[12,{"name":"RPG"}]}, 3, {"id":6,"name":"H"}]'
    responses = landed(spark, "metadata", hits)
    assert [(r.external_id, r.genres) for r in normalize.parse_metadata_batch(
        responses).collect()] == [(5, ["RPG"])]
    assert sorted(r.external_id for r in normalize.metadata_records(responses).collect()) == [5, 6]
    store = '{"7":{"success":true,"data":{"type":"game","store_appid":7,"genres":["x",{"description":"Indie"}]}}}'
    assert normalize.parse_store_batch(landed(spark, "store", store)).first().is_indie


def test_text_after_the_json_makes_a_body_unparseable(spark):
    reading = '{"response":{"player_count":3,"result":1}}'
    assert normalize.parse_ccu_batch(landed(spark, "ccu", reading + "<html>", reading)).count() == 1


def test_batch_without_readings_leaves_the_snapshots(spark, small_dir, tmp_path):
    for table in ("games", "ccu_snapshots", "api_responses"):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (df.where("feed != 'ccu'") if table == "api_responses" else df).write.parquet(
            f"{tmp_path}/{table}.parquet")
    stored = spark.read.parquet(f"{small_dir}/ccu_snapshots.parquet").count()
    assert ingest.append_ccu_batch(spark, str(tmp_path)).count() == stored
    assert ccu.stream_ccu_snapshots(spark, str(tmp_path)).count() == 0


def test_streams_read_a_folder_and_later_files(spark, small_dir, tmp_path):
    responses = spark.read.parquet(f"{small_dir}/api_responses.parquet")
    spark.read.parquet(f"{small_dir}/games.parquet").write.parquet(f"{tmp_path}/games.parquet")
    responses.repartition(3).write.parquet(f"{tmp_path}/api_responses.parquet")
    state = {"sink": f"{tmp_path}/sink", "checkpoint": f"{tmp_path}/checkpoint"}
    first = ccu.stream_ccu_snapshots(spark, str(tmp_path), **state).count()
    assert first == ccu.stream_ccu_snapshots(spark, small_dir).count() > 0
    responses.write.mode("append").parquet(f"{tmp_path}/api_responses.parquet")
    assert ccu.stream_ccu_snapshots(spark, str(tmp_path), **state).count() == 2 * first


def test_ranking_csv_has_the_eight_shown_columns(spark, small_dir, tmp_path):
    returned = reports.export_ranking_csv(spark, small_dir, path=f"{tmp_path}/ranking")
    assert "app_id" in returned.columns
    assert spark.read.option("header", True).csv(f"{tmp_path}/ranking").columns == [
        "rank", "name", "price", "revenue", "rating", "complexity_score", "score", "tags"]


@pytest.mark.parametrize("value, kept", [(-(1 << 63), None), ((1 << 63) - 1, (1 << 63) - 1)])
def test_smallest_integer_is_out_of_range(spark, value, kept):
    assert hygiene.sanitize_numbers(spark.createDataFrame([(value,)], "x long")).first().x == kept


def test_valid_replacement_characters_survive_the_repair(spark):
    raw = spark.createDataFrame([(bytearray("a�b".encode() + b"\xff" + b"c"),)], "raw binary")
    text = raw.select(F.col("raw").cast("string").alias("t"))
    assert hygiene.sanitize_strings(text).first().t == "a�bc"
