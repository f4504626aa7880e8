import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def given_rows(medium_dir):
    """Return the documents in ``medium_dir`` as (doc_id, text) tuples."""
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
