"""The command line runs the scheduled jobs."""

from __future__ import annotations

import os

from trafficlens.__main__ import main


def test_orders_and_report_commands(spark, data_dir, capsys):
    tables = os.path.join(data_dir, "sf0.001")
    main(["orders", "--tables", tables])
    main(["report", "--tables", tables, "--k", "3"])
    out = capsys.readouterr().out
    assert "paid_orders" in out and "revenue" in out
    assert "browsername" in out and "province" in out
