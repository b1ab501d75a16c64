"""CSV by header, written reports, and merge operators' laws on generated rows."""

import glob
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapline import schemas
from tapline.operators.dedup import keep_first
from tapline.operators.merge import replace_run, upsert
from tapline.plans import daily, loads
from tapline.sources.csv import read_csv_by_header


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_binds_by_header_with_crlf(spark):
    folder = tempfile.mkdtemp(prefix="tapline-csv-")
    # Made-up rows: columns reordered, an extra column, CRLF line ends and a padded code.
    with open(f"{folder}/routes.csv", "w", newline="") as out:
        out.write("route_name,extra,route_code\r\nBlok M - Kota,x, 1\r\nPulo Gadung - Harmoni,y,B21\r\n")
    df = read_csv_by_header(spark, f"{folder}/routes.csv", schemas.ROUTES)
    assert df.columns == ["route_code", "route_name"]
    assert sorted(df.collect()) == sorted([(" 1", "Blok M - Kota"), ("B21", "Pulo Gadung - Harmoni")])


def test_report_files_hold_the_returned_lines(spark, small_dir):
    wh = loads._daily_state(spark, small_dir, "report-files", stop_after="gold")
    frames = daily.export_reports(wh)
    for name, lines in frames.items():
        want = [r["line"] for r in lines.orderBy("line_no").collect()]
        (part,) = glob.glob(f"{_local(wh.reports)}/{name}/part-*")
        with open(part, newline="") as f:
            got = f.read().split("\n")
        assert got[-1] == "" and got[:-1] == want
        assert want[0].startswith("tanggal,") and want[0].endswith(",etl_run_id,etl_loaded_at")
        assert ",True," in "\n".join(want) or ",False," in "\n".join(want)


KEYS = st.sampled_from(["a", "b", "c", "d", None])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 5), st.sampled_from(["r1", "r2", None])), max_size=8)


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] is not None and r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=ROWS, batch=ROWS, parts=st.integers(1, 4))
def test_upsert_law(spark, target, batch, parts):
    target, batch = _unique(target), _unique(batch)
    schema = "k string, v int, run string"
    t = spark.createDataFrame(target, schema).repartition(parts)
    b = spark.createDataFrame(batch, schema).repartition(parts)
    got = {r["k"]: (r["v"], r["run"]) for r in upsert(t, b, ["k"], ["run"]).collect()}
    want = {k: (v, run) for k, v, run in target}
    for k, v, run in batch:
        want[k] = (want[k][0], run) if k in want else (v, run)
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 3)),
                               st.sampled_from(["BUS", "HALTE"])), max_size=8, unique_by=lambda r: (r[0], r[2])),
       parts=st.integers(1, 3))
def test_keep_first_is_order_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "uuid string, t int, sumber string")
    order = [F.col("t").asc_nulls_last(), F.when(F.col("sumber") == "BUS", 0).otherwise(1)]
    a = sorted(keep_first(df.repartition(parts), ["uuid"], order).collect())
    b = sorted(keep_first(df.orderBy(F.rand(7)), ["uuid"], order).collect())
    assert a == b
    for r in a:
        copies = [x for x in rows if x[0] == r["uuid"]]
        best = min(copies, key=lambda x: (x[1] is None, x[1] if x[1] is not None else 0, x[2] != "BUS"))
        assert (r["t"], r["sumber"]) == (best[1], best[2])


def test_replace_run_drops_only_that_run(spark):
    stored = spark.createDataFrame([("x", "r1"), ("y", "r2"), ("z", None)], "uuid string, etl_run_id string")
    empty = stored.where(F.lit(False))
    assert sorted(replace_run(stored, empty, "r2").collect()) == sorted([("x", "r1"), ("z", None)])
