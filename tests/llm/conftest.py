import pytest

from tests.llm.made_up import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that adds columns whose names collide with those the operators use."""

    def create_df(rows, schema=DOCUMENT_SCHEMA):
        return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))

    return create_df


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
