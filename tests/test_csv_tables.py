"""Tables as CSV text: nothing is lost, and loads from files equal loads from tables."""

import json

import pytest
from pyspark.sql import functions as F

from tapline import cli, schemas
from tapline.plans import seed
from tapline.session import fresh_folder
from tapline.sources.csv import read_csv_by_header, read_csv_text, write_csv_table
from tapline.sources.tables import Sources
from tapline.sources.warehouse import StateTable, Warehouse
from tests.oracle import normalized

# Made-up texts that are easily changed on their way through a text file.
TEXTS = [None, "", " ", '"', '""', 'a "quoted" word', ",", "a,b", " padded ", "\ttab\t", "007", "\\", '\\"', "a\\,b", "null", " x ", "é", "#", "'"]


@pytest.mark.parametrize("texts", [TEXTS, [*TEXTS, "line\nbreak", "\n", "a\r\nb", "\r", '",\n"']])
def test_text_survives(spark, texts):
    path = fresh_folder(spark, "csv") + "/texts.csv"
    df = spark.createDataFrame([(i, t, texts[-1 - i]) for i, t in enumerate(texts)], "n int, a string, b string")
    write_csv_table(df.repartition(2), path)
    assert sorted(map(tuple, read_csv_by_header(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["bus_taps", "shelter_taps"])
def test_seeded_feed_equals_its_table(spark, small_dir, name):
    taps, root = getattr(Sources(spark, small_dir), name), fresh_folder(spark, "csv")
    broken = taps.withColumn("transcode_txt", F.when(F.col("fare_int") == 3500, F.lit('a\n"b",')).otherwise(F.col("transcode_txt")))
    write_csv_table(broken.select(*reversed(taps.columns)), f"{root}/taps.csv")
    target = StateTable(spark, f"{root}/typed", taps.schema)
    seed.seed_source(target, read_csv_text(spark, f"{root}/taps.csv"))
    assert normalized(target.read().collect()) == normalized(broken.collect())
    with pytest.raises(seed.LoadRejected):
        seed.seed_source(target, read_csv_text(spark, f"{root}/taps.csv").unionByName(read_csv_text(spark, f"{root}/taps.csv").limit(1)))
    assert target.read().count() == taps.count()


def test_command_line_loads_csv(spark, small_dir, capsys):
    folder, src = fresh_folder(spark, "csv"), Sources(spark, small_dir)
    for name in ("bus_taps", "shelter_taps", "routes", "shelter_corridors", "bus_roster"):
        write_csv_table(getattr(src, name), f"{folder}/{name}.csv")
    found = []
    for source, kind in ((small_dir, "parquet"), (folder, "csv")):
        warehouse = fresh_folder(spark, "cli")
        cli.main(["--sources", source, "--format", kind, "--warehouse", warehouse, "--run-date", "2025-07-24"])
        found.append((json.loads(capsys.readouterr().out.strip().splitlines()[-1]), normalized(Warehouse(spark, warehouse).gold.read().collect())))
    assert found[0] == found[1] and found[0][1]


def test_headers_bind_by_name(spark):
    path = fresh_folder(spark, "csv") + "/routes.csv"
    write_csv_table(spark.createDataFrame([("A - B", "x", "1")], "route_name string, extra string, route_code string"), path)
    assert [tuple(r) for r in read_csv_by_header(spark, path, schemas.ROUTES).collect()] == [("1", "A - B")]
