"""The command-line runner writes versions and reports them."""

import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_revenue_refresh(tmp_path, sf001):
    out = subprocess.run([sys.executable, "-m", "carebeam", "revenue-refresh", "--landed", sf001, "--out",
                          str(tmp_path / "marts"), "--master", "local[2]"], cwd=ROOT, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    written = json.loads(out.stdout[out.stdout.index("{"):])
    assert set(written) == {"invoices", "mv_daily_revenue"}
    assert os.path.exists(os.path.join(written["mv_daily_revenue"], "_SUCCESS"))
