import pytest

from tests.llm.samples import DOCUMENT_SCHEMA, with_clashing_columns


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for documents from (doc_id, text, lang, source) tuples or their prefixes.

    Each DataFrame also has columns whose names collide with those the operators create.
    """
    return lambda rows: with_clashing_columns(table(DOCUMENT_SCHEMA, list(rows)))


@pytest.fixture
def duck(duck, data_dir):
    for name in ("documents", "labels", "embeddings"):
        duck.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return duck
