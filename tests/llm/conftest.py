import pytest

from ordertide.sources.workspace import shared_folder


@pytest.fixture(scope="session", autouse=True)
def working_folder(spark):
    return shared_folder(spark)


@pytest.fixture(scope="session")
def table(spark):
    """A table of made-up documents, with clashing and unused columns."""

    def make(texts):
        rows = [(i, t, "en", f"s{i % 2}", "x", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, n bigint")

    return make
