"""Edge cases of the load on small rows built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline import schemas
from tapline.functions import coerce_bool, coerce_int, normalize_identifier, parse_month_first_date, trim_key
from tapline.operators.summaries import SummaryRejected
from tapline.plans import daily
from tapline.plans.runs import RunStamp
from tapline.session import fresh_folder
from tapline.sources.warehouse import Warehouse

BODY_NUMBERS = [
    ("NBR486", "NBR-486"), ("KLG4590", "KLG-459"), ("LGS4315-", "LGS-431"), ("KLG5036_B", "KLG-503"),
    ("BRT53_A", "BRT-053"), ("ab1c", "ABC-001"), ("tj 7", "TJ-007"), ("123", "-123"), ("ABC", "ABC-000"),
    ("", "-000"), (None, "-"),
]


def test_normalize_identifier(spark):
    df = spark.createDataFrame(BODY_NUMBERS, "raw string, want string")
    got = df.select("want", normalize_identifier("raw").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_trim_and_parsers(spark):
    df = spark.createDataFrame([(" \t x y　", "7/3/2025", " 3500.0", "f"), (None, "07/03/2025", "x", "")],
                               "s string, d string, i string, b string")
    rows = df.select(trim_key("s").alias("s"), parse_month_first_date("d").alias("d"), coerce_int("i").alias("i"),
                     coerce_bool("b").alias("b")).collect()
    assert rows[0]["s"] == "x y" and rows[1]["s"] is None
    assert rows[0]["d"] == rows[1]["d"] == dt.date(2025, 7, 3)
    assert rows[0]["i"] == 3500 and rows[1]["i"] is None
    assert rows[0]["b"] is False and rows[1]["b"] is True


def _tap(uuid, location, fare, status, inserted):
    at = dt.datetime(2025, 7, 1, 7, 59)
    ins = None if inserted is None else dt.datetime(2025, 7, 1, *inserted)
    return dict(uuid=uuid, waktu_transaksi=at, location=location, card_number_var="0001", card_type_var="Flazz",
                balance_before_int=50000, fare_int=fare, balance_after_int=50000 - fare, transcode_txt="T",
                gate_in_boo=True, p_latitude_flo=0.0, p_longitude_flo=0.0, status_var=status,
                free_service_boo=False, insert_on_dtm=ins)


def _feed(spark, rows, schema, location_col):
    out = []
    for r in rows:
        r = dict(r)
        r[location_col] = r.pop("location")
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def _feeds(spark, bus_rows, shelter_rows):
    routes = spark.createDataFrame([("1", "Blok M - Kota"), ("B21", "Bekasi - Cawang"), ("C12", "Cibubur - Tendean")],
                                   schemas.ROUTES)
    shelters = spark.createDataFrame([("Tosari", "1", None)], schemas.SHELTER_CORRIDORS)
    roster = spark.createDataFrame([("7/1/2025", "KLG4590", "B21"), ("7/2/2025", "KLG4590", "C12"),
                                    ("7/1/2025", "BRT53_A", "1")], schemas.BUS_ROSTER_RAW)
    return daily.Feeds(bus=_feed(spark, bus_rows, schemas.BUS_TAPS, "no_body_var"),
                       shelter=_feed(spark, shelter_rows, schemas.SHELTER_TAPS, "shelter_name_var"),
                       routes=routes, shelters=shelters, roster=roster)


R1 = RunStamp("r1", dt.datetime(2025, 7, 1, 17, 0, 5))
R2 = RunStamp("r2", dt.datetime(2025, 7, 2, 17, 0, 5))


def _gold(wh):
    out = {}
    for r in wh.gold.read().collect():
        dim = {"card_type": r["card_type_var"], "fare": r["fare_int"], "route": r["route_code"]}[r["summary"]]
        out[(r["summary"], dim)] = (r["jumlah_pelanggan"], r["total_amount"], r["etl_run_id"])
    return out


def test_two_runs(spark):
    r1_bus = [_tap("t1", "KLG4590", 3500, "S", (8, 0)), _tap("t2", "BRT53_A", 2000, "S", (8, 0)),
              _tap("t4", "KLG4590", 3500, "F", (8, 0)), _tap("t5", None, 0, "S", None),
              _tap("t6", "KLG4590", 20000, "S", None)]
    r1_shelter = [_tap("t3", "Tosari", 3500, "S", (8, 0)), _tap("t4", "Tosari", 3500, "S", (8, 5)),
                  _tap("t6", "Tosari", 35000, "S", (9, 0)), _tap("t7", "Tosari", 2000, None, (8, 0))]
    wh = Warehouse(spark, fresh_folder(spark, "two-runs"))
    daily.run_daily_load(wh, _feeds(spark, r1_bus, r1_shelter), R1)
    assert wh.silver.read().count() == 7
    g = _gold(wh)
    assert g[("card_type", "Flazz")][:2] == (5, 44000)
    assert {k[1]: v[:2] for k, v in g.items() if k[0] == "fare"} == {0: (1, 0), 2000: (1, 2000), 3500: (2, 7000),
                                                                      35000: (1, 35000)}
    assert {k[1]: v[:2] for k, v in g.items() if k[0] == "route"} == {"1": (3, 40500), "B21": (1, 3500),
                                                                       "C12": (1, 3500)}
    r2_bus = [_tap("t2", "BRT53_A", 2000, "F", (8, 0))]
    r2_shelter = [_tap("t3", "Tosari", 20000, "S", (8, 0))]
    daily.run_daily_load(wh, _feeds(spark, r2_bus, r2_shelter), R2)
    silver = {r["uuid"]: r for r in wh.silver.read().collect()}
    assert len(silver) == 7
    assert silver["t2"]["is_pelanggan"] is False and silver["t2"]["status_var"] == "S"
    assert silver["t3"]["fare_int"] == 3500 and silver["t1"]["etl_run_id"] == "r1"
    g = _gold(wh)
    assert g[("card_type", "Flazz")][:2] == (4, 42000)
    assert g[("fare", 2000)] == (1, 2000, "r1")
    assert g[("route", "1")][:2] == (2, 38500)
    # Repeating r2 changes only load times; an empty reload of r2 clears it from the raw layer.
    daily.run_daily_load(wh, _feeds(spark, r2_bus, r2_shelter), RunStamp("r2", R2.loaded_at + dt.timedelta(hours=1)))
    assert {k: v for k, v in _gold(wh).items()} == g
    daily.build_bronze(wh, _feed(spark, [], schemas.BUS_TAPS, "no_body_var"),
                       _feed(spark, [], schemas.SHELTER_TAPS, "shelter_name_var"), R2)
    assert {r[0] for r in wh.raw.read().select("etl_run_id").distinct().collect()} == {"r1"}


def test_null_card_type_rejects_all_summaries(spark):
    bad = _tap("t9", "KLG4590", 3500, "S", (8, 0))
    bad["card_type_var"] = None
    wh = Warehouse(spark, fresh_folder(spark, "reject"))
    with pytest.raises(SummaryRejected):
        daily.run_daily_load(wh, _feeds(spark, [bad], []), R1)
    assert wh.gold.commit_record()["row_count"] == 0 and wh.silver.commit_record()["row_count"] > 0


def test_plans_prune_and_stay_in_the_jvm(spark, small_dir):
    from tapline.plans import loads, summaries
    plan = summaries.summary_by_route(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "ArrowEvalPython" not in plan
    wh = loads.new_warehouse(spark, "plan-check")
    src = loads.Sources(spark, small_dir)
    daily.build_bronze(wh, src.bus_taps, src.shelter_taps, R1)
    scan = wh.raw.run("r1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(etl_run_id" in scan and "= r1)]" in scan
    assert wh.raw.run("r1").where(F.col("sumber") == "BUS").count() == src.bus_taps.count()


def test_merge_shuffles_only_the_batch(spark, small_dir):
    from tapline.operators.merge import upsert
    from tapline.plans import loads
    from tapline.plans.cleaning import clean_taps
    src = loads.Sources(spark, small_dir)
    wh = loads.new_warehouse(spark, "merge-plan")
    loads.adopt_prior_state(wh, src, with_gold=False)
    daily.build_bronze(wh, src.bus_taps, src.shelter_taps, R1)
    merged = upsert(wh.silver.read(), clean_taps(wh.raw.run("r1"), R1), schemas.SILVER_KEY, schemas.SILVER_UPDATABLE)
    merged.write.format("noop").mode("overwrite").save()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    check = wh.silver.read().groupBy("uuid").count()
    check.write.format("noop").mode("overwrite").save()
    assert "Exchange" not in check._jdf.queryExecution().executedPlan().toString()


def test_retirable_states_keep_the_newest(spark):
    from tapline.sources.warehouse import StateTable
    table = StateTable(spark, fresh_folder(spark, "retire") + "/t", schemas.ROUTES)
    for i in range(4):
        table.write(spark.createDataFrame([(str(i), "x")], schemas.ROUTES))
    assert [p.rsplit("/", 1)[1] for p in table.retirable(keep=2)] == ["00000001", "00000002"]
    assert table.read().collect()[0]["route_code"] == "3"


def test_route_code_with_two_names_rejects_all_summaries(spark):
    feeds = _feeds(spark, [_tap("t1", "BRT53_A", 2000, "S", (8, 0))], [])
    # Made-up route list: code 1 appears with two different names.
    feeds.routes = spark.createDataFrame([("1", "Blok M - Kota"), ("1", "Blok M - Kota Tua")], schemas.ROUTES)
    wh = Warehouse(spark, fresh_folder(spark, "two-names"))
    with pytest.raises(SummaryRejected):
        daily.run_daily_load(wh, feeds, R1)
    assert wh.gold.commit_record()["row_count"] == 0


def test_gold_fails_on_tables_with_null_keys_on_successful_taps(spark, odd_dir):
    from tapline.plans import loads
    with pytest.raises(SummaryRejected):
        loads.build_gold(spark, odd_dir).count()


def test_lateness_truncates_toward_zero_and_counts_a_full_day(spark):
    from tapline.plans.quality import lateness
    rows = [("BUS", dt.datetime(2025, 7, 1, 10, 0, 1, 500000), dt.datetime(2025, 7, 1, 10, 0, 0)),
            ("HALTE", dt.datetime(2025, 7, 1, 10, 0, 0), dt.datetime(2025, 7, 2, 10, 0, 0)),
            ("HALTE", dt.datetime(2025, 7, 1, 11, 0, 0), None)]
    raw = spark.createDataFrame(rows, "sumber string, waktu_transaksi timestamp_ntz, insert_on_dtm timestamp_ntz")
    got = {r["sumber"]: r for r in lateness(raw.withColumn("tanggal", F.to_date("waktu_transaksi"))).collect()}
    assert (got["BUS"]["taps"], got["BUS"]["late_taps"], got["BUS"]["max_delay_seconds"]) == (1, 0, -1)
    assert (got["HALTE"]["taps"], got["HALTE"]["late_taps"], got["HALTE"]["max_delay_seconds"]) == (1, 1, 86400)
