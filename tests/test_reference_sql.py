"""Every query with reference SQL returns exactly what the SQL states.

Run over the smallest tables and over the odd tables (NULLs, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest

from reference_check import assert_same, data_dir
from workpulse import reports
from workpulse.reference_sql import available, reference_sql

NAMES = [n for n in available() if hasattr(reports, n)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(reports, name)(spark, folder), folder, reference_sql(name))


def test_every_sql_file_has_a_report():
    assert set(available()) <= {n for n in dir(reports) if not n.startswith("_")}
