import pytest

SCHEMA = "doc_id long, text string, lang string, TEXT string, shard string, kept string, id int"


@pytest.fixture
def documents(spark):
    """Builds documents from (id, text) rows, with further columns whose names clash
    with those that operators use."""

    def build(rows):
        return spark.createDataFrame([(i, t, "xx", "other", "a", "b", 0) for i, t in rows], SCHEMA)

    return build
