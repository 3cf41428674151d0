"""The command line runs a load and the KPIs; the source scan skips missing sources."""

import json
import logging

from starmart.__main__ import main
from starmart.plans.jobs import raw_source_counts
from starmart.sources.raw import source_path


def test_command_line_load_then_kpis(spark, root, workdir, capsys):
    source = f"{root}/sf0.001"
    main(["load", "--source", source, "--warehouse", f"{workdir}/wh"])
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(["load", "--source", source, "--warehouse", f"{workdir}/wh"])
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["counts"]["orders"][0] > 0 and second["counts"]["orders"] == [0, 0, 0]
    assert first["mark"] == second["mark"]
    main(["kpis", "--warehouse", f"{workdir}/wh"])
    out = capsys.readouterr().out
    assert "Revenue by Month" in out and "Orders by State" in out


def test_seven_source_scan_skips_missing_sources(spark, root, workdir, caplog):
    for name in ("orders", "reviews"):
        spark.read.parquet(source_path(f"{root}/sf0.001", name)).write.parquet(source_path(workdir, name))
    with caplog.at_level(logging.WARNING):
        got = {r.source_table: r.row_count for r in raw_source_counts(spark, workdir).collect()}
    want = {n: spark.read.parquet(source_path(f"{root}/sf0.001", n)).count() for n in ("orders", "reviews")}
    assert got == want
    missing = [r.getMessage() for r in caplog.records if "not found" in r.getMessage()]
    assert len(missing) == 5
