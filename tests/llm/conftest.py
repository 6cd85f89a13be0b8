import pytest


@pytest.fixture(scope="session", autouse=True)
def package_on_executors(spark):
    from crisisflow.llm.tables import ship_package

    ship_package(spark)
