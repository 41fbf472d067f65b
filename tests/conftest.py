import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.operators.slicing import SLICE_ROWS_CONF
from quotemill.schemas import INPUT_SCHEMAS
from quotemill.session import CHECKPOINT_DIR_CONF, session_builder
from quotemill.sources.warehouse import Warehouse
from tests.made_up import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("quotemill-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(CHECKPOINT_DIR_CONF, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_SCHEMAS, [])
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_dir):
    """Map each ``query`` in the module's selected tests to a future of its DataFrame and Arrow table.

    Query planning dominates the runtime of small queries, so they run concurrently. The edge-case tables use
    a tiny slice size to exercise the code paths for groups that are too large for one task.
    """
    session = spark.newSession()
    if data_dir == awkward_dir:
        session.conf.set(SLICE_ROWS_CONF, "2")

    def run_query(query):
        result_df = query(session, data_dir)
        return result_df, result_df.toArrow()

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", catalog_prefix=None)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that takes a table name and makes only the next publish of that table fail."""
    original_publish = Warehouse.publish
    tables_to_fail = set()

    def publish_or_fail(self, name, *args):
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise SimulatedCrash(f"stopped before publishing {name}")
        original_publish(self, name, *args)

    monkeypatch.setattr(Warehouse, "publish", publish_or_fail)
    return tables_to_fail.add
