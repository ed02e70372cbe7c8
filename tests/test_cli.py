"""The command line runs single jobs and the checks against a landing folder."""

from __future__ import annotations

import pytest

from goldleaf.__main__ import find_job, main
from tests.conftest import data_dir


def test_job_and_validate_commands_run(spark, capsys):
    root = data_dir("sf0.001")
    assert main(["job", root, "kpi_total_orders"]) == 0
    assert "total_orders" in capsys.readouterr().out
    assert main(["validate", root]) == 0
    assert "not_null:OrderID" in capsys.readouterr().out


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
