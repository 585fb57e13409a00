import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import awkward_tables
from tests.rows import write_input_tables
from trendlake.operators.slices import SLICE_ROWS_SETTING
from trendlake.session import build_session

_OUTCOME = pytest.StashKey[Future]()


def _is_concurrent(item: pytest.Function) -> bool:
    serial_fixtures = {"monkeypatch", "capsys", "caplog", "request"}.intersection(
        inspect.signature(item.obj).parameters
    )
    return bool(item.get_closest_marker("concurrent")) and not (
        serial_fixtures or hasattr(item.obj, "hypothesis")
    )


@pytest.fixture(autouse=True)
def _run_concurrent_tests(request, tmp_path_factory):
    """Run a module's ``concurrent`` tests in a thread pool, because one small job leaves most cores idle."""

    def resolve_arguments(item: pytest.Function) -> dict:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        overrides = parameters | {"tmp_path": tmp_path_factory.mktemp("test")}
        names = inspect.signature(item.obj).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in names
        }

    if _is_concurrent(request.node) and _OUTCOME not in request.node.stash:
        items = [
            item
            for item in request.session.items
            if item.module is request.module and _is_concurrent(item)
        ]
        with ThreadPoolExecutor(6) as pool:
            for item in items:
                item.stash[_OUTCOME] = pool.submit(item.obj, **resolve_arguments(item))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to verify that results do not depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """Return a session with a small slice size, so groups of a few dozen rows count as oversized."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "16")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())
