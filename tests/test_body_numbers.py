"""Standard body numbers wherever a job returns them, against a plain statement of the rule."""

from collections import defaultdict

import pytest

from tapline.functions import WHITESPACE, normalize_identifier, parse_month_first_date
from tapline.plans import cleaning, loads, quality
from tapline.plans.runs import DAILY_RUN
from tapline.sources.tables import Sources
from tests.test_text_properties import normalized_py


def test_examples(spark):
    pairs = {"MYS486": "MYS-486", "SAT4590": "SAT-459", "DMR53_A": "DMR-053", "ab1c": "ABC-001", "123": "-123", "ABC": "ABC-000",
             "": "-000", None: "-", "É1٣": "-001", "KLG5036_B": "KLG-503"}
    found = spark.createDataFrame([(k,) for k in pairs], "number string").select("number", normalize_identifier("number").alias("standard"))
    assert {r.number: r.standard for r in found.collect()} == pairs


@pytest.mark.parametrize("job", [cleaning.clean_batch, loads.build_silver])
def test_cleaned_taps(spark, small_dir, job):
    taps = job(spark, small_dir).where(f"etl_run_id = '{DAILY_RUN.run_id}'").join(
        cleaning.clean_batch(spark, small_dir).select("uuid", "sumber", "lokasi_var").toDF("uuid", "feed", "place"), "uuid").collect()
    assert taps and all(t.lokasi_standardized == (normalized_py(t.place) if t.feed == "BUS" else t.place) for t in taps)


def test_counts_per_raw_number(spark, odd_dir):
    expected = defaultdict(int)
    for r in Sources(spark, odd_dir).bus_taps.select("no_body_var").collect():
        expected[r.no_body_var] += 1
    found = cleaning.normalize_body_number(spark, odd_dir).collect()
    assert {r.no_body_var: (r.lokasi_standardized, r.taps) for r in found} == {k: (normalized_py(k), n) for k, n in expected.items()}


def test_collisions(spark, small_dir):
    src, sharing, routes = Sources(spark, small_dir), defaultdict(set), defaultdict(set)
    known = {r.route_code.strip(WHITESPACE) for r in src.routes.collect() if r.route_code is not None}
    for r in src.bus_roster.where("bus_body_no is not null").collect():
        number = r.bus_body_no.strip(WHITESPACE)
        sharing[normalized_py(number)].add(number)
        routes[normalized_py(number)] |= {r.rute_realisasi} & known
    found = quality.body_number_collisions(spark, small_dir).collect()
    assert {tuple(r) for r in found} == {(k, len(v), len(routes[k]), len(routes[k]) > 1) for k, v in sharing.items() if len(v) > 1}


def test_month_first_dates(spark):
    texts = {"7/3/2025": "2025-07-03", "07/03/2025": "2025-07-03", "007/3/2025": None, "7/003/2025": None, "7/3/25": None, "13/1/2025": None,
             "2/30/2025": None, " 7/3/2025": None, "7/3/2025\n": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_month_first_date("t").cast("string").alias("d"))
    assert {r.t: r.d for r in found.collect()} == texts
