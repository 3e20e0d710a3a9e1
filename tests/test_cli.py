"""The command line: listing reports, writing one report, running the whole job."""

from __future__ import annotations

from salesmart.__main__ import main
from salesmart.plans import queries as q
from tests.conftest import delivery


def test_list_names_every_report(spark, capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"top_color_per_year", "avg_lead_time_by_category", "primary_key_audit_detail"} <= listed


def test_report_writes_the_whole_result(spark, tmp_path):
    out = str(tmp_path / "report")
    assert main(["report", "order_totals", "--data-dir", delivery("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == q.order_totals(spark, delivery("sf0.001")).count()


def test_build_shows_both_answers(spark, tmp_path, capsys):
    assert main(["build", "--data-dir", delivery("sf0.001"), "--warehouse", str(tmp_path / "wh"), "--salt-buckets", "4"]) == 0
    shown = capsys.readouterr().out
    assert "TotalRevenue" in shown and "AvgLeadTimeInBusinessDays" in shown
