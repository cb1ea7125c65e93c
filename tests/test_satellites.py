import datetime as dt
import math
from collections import defaultdict

import pytest

from brook.plans import telemetry
from brook.sources.tables import read_table
from conftest import data_dir
from oracle import assert_same_rows

ODD = "odd"


def root_of(scale):
    return data_dir("0.001").replace("sf0.001", "odd") if scale == ODD else data_dir(scale)


def silver_rows(spark, root):
    return telemetry.silver_readings(read_table(spark, root, "telemetry_records")).collect()


def epoch(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("scale", ["0.01", ODD])
def test_silver_matches_sql(spark, scale):
    root = root_of(scale)
    assert_same_rows(telemetry.silver_telemetry_query(spark, root), telemetry.SILVER_TELEMETRY_SQL,
                     root, digits=6)


@pytest.fixture(scope="module", params=["0.01", ODD])
def silver(request, spark):
    root = root_of(request.param)
    return root, silver_rows(spark, root)


def by_id(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["id"]].append(r)
    for v in out.values():
        v.sort(key=lambda r: r["event_time"])
    return out
