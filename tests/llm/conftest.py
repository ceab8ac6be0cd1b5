import pyarrow.parquet as pq
import pytest

from demandcast.llm.plans import DOCUMENTS
from tests.helpers import write_parquet
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session", params=["odd", "sample"])
def corpus_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    data_dir = tmp_path_factory.mktemp("corpus")
    write_parquet(data_dir / "documents.parquet", DOCUMENTS, make_edge_case_documents())
    return str(data_dir)


@pytest.fixture(scope="session")
def documents(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def texts(documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in documents}
