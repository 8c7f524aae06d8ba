import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from epistar.sources.feeds import ALL_FEEDS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("epistar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epistar-tests-"))
    yield session


def make_feeds(spark, rows: dict[str, list[tuple]], province=("99", "PROVINSI UJI")):
    """Feeds from compact rows ``(area_code, area_name, year, [category], count)``.

    Ids are assigned in listing order; feeds not listed are empty.
    """
    out = {}
    next_id = 1
    for spec in ALL_FEEDS:
        data = []
        for r in rows.get(spec.table, []):
            if spec.category:
                code, name, year, cat, count = r[:5]
                rid = r[5] if len(r) > 5 else None
                vals = [code, name, cat, count]
            else:
                code, name, year, count = r[:4]
                rid = r[4] if len(r) > 4 else None
                vals = [code, name, count]
            if rid is None:
                rid, next_id = next_id, next_id + 1
            if spec.category:
                data.append((rid, province[0], province[1], vals[0], vals[1], vals[2], vals[3],
                             "ORANG", year))
            else:
                data.append((rid, province[0], province[1], vals[0], vals[1], vals[2], "ORANG",
                             year))
        out[spec.table] = spark.createDataFrame(data, spec.schema)
    return out

