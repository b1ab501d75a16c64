"""Stored state survives failed reloads, new sessions and new stream checkpoints."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import coerce_int, int_is_fractional, int_is_too_large, parse_iso_timestamp
from tapline.session import fresh_folder
from tapline.sources.csv import read_csv_by_header
from tapline.sources.warehouse import RawLayer
from tapline.streaming.kept import KeptTaps, run_kept_stream
from tapline.streaming.landing import RAW_STREAM


def _taps(spark, schema, names):
    columns = [F.col("value").alias(f.name) if f.name == "uuid" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.createDataFrame([(n,) for n in names], "value string").select(*columns)


def _runs(layer):
    return {(r.etl_run_id, r.uuid) for r in layer.read().collect()}


def test_raw_runs_survive_failure_and_new_sessions(spark):
    path = fresh_folder(spark, "raw")
    layer, batch = RawLayer(spark, path), lambda names: _taps(spark, schemas.BRONZE, names)
    assert layer.read().count() == 0
    layer.replace_run(batch(["a", "b"]), "day 1T00:00:00+00:00")
    layer.replace_run(batch(["c"]), "day 2")
    stored = {("day 1T00:00:00+00:00", "a"), ("day 1T00:00:00+00:00", "b"), ("day 2", "c")}
    broken = batch(["d", "e"]).withColumn("uuid", F.when(F.col("uuid") == "e", F.raise_error(F.lit("made to fail"))).otherwise(F.col("uuid")))
    with pytest.raises(Exception, match="made to fail"):
        layer.replace_run(broken, "day 2")
    assert _runs(layer) == stored
    spark.sql(f"DROP TABLE {layer.table}")  # a new session's catalog knows nothing of earlier runs
    again = RawLayer(spark.newSession(), path)
    assert _runs(again) == stored
    assert again.replace_run(batch([]), "day 2") == 0
    assert _runs(again) == stored - {("day 2", "c")}


def test_new_checkpoint_goes_on_with_the_stored_taps(spark):
    root = fresh_folder(spark, "stream")
    sink = KeptTaps(spark, f"{root}/state")
    for k, names in enumerate((["a", "b"], ["b", "c"], ["d"])):
        _taps(spark, RAW_STREAM, names).write.parquet(f"{root}/in{k}")
        stream = spark.readStream.schema(RAW_STREAM).parquet(f"{root}/in{k}")
        run_kept_stream(spark, stream, sink, f"{root}/checkpoint{k}")
        run_kept_stream(spark, stream, sink, f"{root}/checkpoint{k}")
    assert sorted(r.uuid for r in sink.kept.read().collect()) == ["a", "b", "c", "d"]


def test_csv_fields_with_quotes_commas_and_line_breaks(spark):
    path = fresh_folder(spark, "csv")
    text = 'route_code,route_name\nQ1,"Line ""A"", north"\nQ2,"two\nlines"\n'  # made-up routes
    spark.createDataFrame([(text,)], "value string").write.option("lineSep", "\n").text(path)
    found = read_csv_by_header(spark, path, schemas.ROUTES).where("route_code is not null").collect()
    assert {tuple(r) for r in found} == {("Q1", 'Line "A", north'), ("Q2", "two\nlines")}


def test_numbers_and_times_are_read_strictly(spark):
    texts = ["3.0000000001", "3000000000", " 3500.0", "-7", ".5", "x", "", None, "2147483647", "1" * 60]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [tuple(r) for r in rows.select(coerce_int("t"), int_is_fractional("t"), int_is_too_large("t")).collect()]
    assert found == [(None, True, False), (None, False, True), (3500, False, False), (-7, False, False), (None, True, False),
                     (None, False, False), (None, False, False), (None, False, False), (2147483647, False, False), (None, False, True)]
    times = spark.createDataFrame([("2025-07-01 10:00:00",), ("2025-07-01 10:00:00\n",)], "t string")
    assert [r[0] for r in times.select(parse_iso_timestamp("t")).collect()] == [dt.datetime(2025, 7, 1, 10), None]
