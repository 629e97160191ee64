import pytest

from blockledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns whose names the operators use inside."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "src0", None, 1, "x") for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, row int, lines string").repartition(3)

    return make
