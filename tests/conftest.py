import duckdb
import pytest

from helpers import folder
from mapaudit.session import build_session

TABLES = ("osm_entities", "pbf_files", "extract_requests")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="mapaudit-tests", shuffle_partitions=4,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    cache = {}

    def connect(name: str):
        if name not in cache:
            con = duckdb.connect()
            for table in TABLES:
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                            f"read_parquet('{folder(name)}/{table}.parquet')")
            cache[name] = con
        return cache[name]
    return connect
