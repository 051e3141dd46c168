import os
from pathlib import Path

import pytest

from churnworks.runtime import session_builder
from churnworks.sources.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("churnworks-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_tables), output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture
def scratch(monkeypatch) -> dict[str, Store]:
    """Record the latest scratch store created by the code under test for each prefix."""
    stores, original_scratch = {}, Store.scratch

    def scratch_spy(spark, prefix: str) -> Store:
        stores[prefix] = original_scratch(spark, prefix)
        return stores[prefix]

    monkeypatch.setattr(Store, "scratch", staticmethod(scratch_spy))
    return stores
