import pytest

from skyproof.session import local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, memory="4g")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.sparkContext.setLogLevel("ERROR")
    # Use a large UTC offset to expose any dependency on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session
