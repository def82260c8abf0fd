"""Every job that has reference SQL equals it, on the smallest scale and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so the rules
for dirty input are compared as well as the clean path.
"""

from __future__ import annotations

import os

import pytest

from panelcast.oracles import ORACLE_SQL
from panelcast.plans import jobs
from tests.support import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    expected = duck(folder, ORACLE_SQL[name])
    got = getattr(jobs, name)(spark, folder)
    assert_same(got, expected, rtol=1e-6, atol=1e-6)
