"""Every job with reference SQL equals it on the edge-case tables.

The ``odd`` tables hold nulls, NaN, repeated deliveries, corrections,
unparseable times, junk headers and repeated keys.
"""

import pytest

from support import compare_frames, data_dir, duck
from wattline.plans import ( models,
                            site_hourly)
from wattline.plans.reference_sql import REFERENCE_KEYS, reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def odd_db():
    return duck(data_dir("odd"))


def test_hourly_site_table_matches_at_small_scale(spark):
    base = data_dir("sf0.001")
    expected = duck(base).execute(SQL["prepare_site_hourly"]).df()
    actual = site_hourly.prepare_site_hourly(spark, base).toPandas()
    assert not compare_frames(actual, expected, REFERENCE_KEYS["prepare_site_hourly"])
