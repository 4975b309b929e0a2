"""Catalog tables are read by name with the session's own catalog and with a Hive metastore."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap
import uuid


def test_command_line_runs_a_job(data_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run(
        [sys.executable, "-m", "shopflow", "retail.total_revenue",
         os.path.join(data_dir, "sf0.001"), "--master", "local[2]", "--show", "1"],
        capture_output=True, text=True, cwd=repo, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "revenue" in out.stdout
