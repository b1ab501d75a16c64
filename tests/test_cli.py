"""The command line runs a daily load and repeating the date is safe."""

import json

from tapline import cli
from tapline.session import fresh_folder
from tapline.sources.warehouse import Warehouse


def test_cli_runs_and_repeats(spark, small_dir, capsys):
    warehouse = fresh_folder(spark, "cli")
    args = ["--sources", small_dir, "--warehouse", warehouse, "--run-date", "2025-07-24"]
    cli.main(args)
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["run_id"] == "scheduled__2025-07-24T17:00:00+00:00"
    rows = sorted(Warehouse(spark, warehouse).gold.read().drop("etl_loaded_at").collect())
    cli.main(args)
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first == second
    assert sorted(Warehouse(spark, warehouse).gold.read().drop("etl_loaded_at").collect()) == rows
