from __future__ import annotations

import pytest

from martwright import build_session, scratch_scope
from tests.deliveries import SIX_ORDERS, generate_messy_rows
from tests.support import sample_delivery_path, session_settings, write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST transitions: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Havana",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def own_scratch_tables():
    with scratch_scope():
        yield


@pytest.fixture(params=[1, 7, 32])
def slices(request, spark):
    """Set the shuffle partition count and disable AQE coalescing to simulate a large table."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield request.param


@pytest.fixture(scope="session")
def sample():
    return sample_delivery_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_delivery_path("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("messy"), generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def six_orders(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("six_orders"), SIX_ORDERS)


@pytest.fixture
def source(request):
    """Return the delivery fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")
