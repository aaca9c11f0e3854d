import pytest

from tests import awkward_data
from tests.support import LARGE_DATA_CONF, make_df, make_line, sample_data_dir, settings
from tillroll.runtime.session import build_session
from tillroll.schemas import RAW_LINE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillroll-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # 2011-03-27 01:30 falls in this zone's DST gap, which exposes unintended time zone conversions.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_data_plans(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small data", "large data"])
def either_plan(request, spark):
    with settings(spark, LARGE_DATA_CONF if request.param == "large data" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_ledger(spark):
    """Return eleven raw invoice lines, few enough to compute expected results by hand."""
    rows = [
        make_line("1001", "A", 2, "2011-09-01 23:00", "0.50", "1"),
        make_line("1001", "B", 3, "2011-09-01 23:00", "1.00", "1", text="Jar"),
        make_line("1001", "B", 3, "2011-09-01 23:00", "1.00", "1", text="Jar"),
        make_line("C1002", "A", -2, "2011-09-02 01:00", "0.50", "1"),
        make_line("1003", "B", 4, "2011-10-01 00:00", "2.00", "1", text="Jar"),
        make_line("1004", "A", 1, "2011-09-10 10:00", "3.00", "2", "FR", text=None),
        make_line("1005", "B", 0, "2011-09-10 10:00", "2.00", "2", "FR", text=" \t"),
        make_line("C1006", "A", -1, "2011-10-10 10:00", "3.00", "2", "FR"),
        make_line("1007", "A", 5, "2011-11-20 12:00", "0.50", None),
        make_line("1008", "D", -7, "2011-09-05 09:00", "0.00", None, text=None),
        make_line("1009", "E", 1, None, "-5.00", "3", text="Fee"),
    ]
    return make_df(spark, rows, RAW_LINE)
