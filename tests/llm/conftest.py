import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_tasks(request):
    """Reduce shuffle partitions, since Python task startup overhead dominates on tiny tables."""
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "2"}
    ):
        yield
