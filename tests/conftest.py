import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests import warehouses
from wordprior.operators.joins import BROADCAST_BUDGET_KEY
from wordprior.plans.warehouse import Warehouse
from wordprior.session import get_session
from wordprior.sources.files import MetadataFolder


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` warehouses."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, original in original_values.items():
        spark.conf.unset(key) if original is None else spark.conf.set(key, original)


@pytest.fixture
def broadcast_limit(settings):
    """Set the broadcast budget and disable auto-broadcast joins to simulate an oversized model."""

    def set_limit(n_bytes: int) -> None:
        settings(BROADCAST_BUDGET_KEY, n_bytes)
        settings("spark.sql.autoBroadcastJoinThreshold", -1)

    return set_limit


@pytest.fixture
def stored_tables(spark, monkeypatch):
    """Record the columns of each DataFrame that is written or checkpointed during a test."""
    df_class = type(spark.range(0))
    recorded_columns = []

    def spy_on(method):
        def wrapper(df, *args):
            recorded_columns.append(df.columns)
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return recorded_columns


@pytest.fixture
def stop_at_commit():
    """Return a context manager that injects a failure at the n-th commit and expects it to raise.

    The failure occurs just before the commit, or just after it if ``after`` is true.
    """

    @contextmanager
    def inject_failure(n: int, after: bool = False):
        original_create = MetadataFolder.create
        call_counter = count(1)

        def create_or_fail(folder: MetadataFolder, name: str, content: str) -> None:
            should_fail = next(call_counter) == n
            if after or not should_fail:
                original_create(folder, name, content)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(MetadataFolder, "create", create_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Warehouse:
    data_dir = tmp_path_factory.mktemp("awkward")
    return Warehouse(spark, warehouses.write_warehouse(data_dir, warehouses.awkward()))
