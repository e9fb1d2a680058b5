import pytest

from staysift.llm.pii import fit_tagger
from tests.llm.support import EDGE_CASE_ROWS, documents, prose


@pytest.fixture(scope="session")
def tagger(spark):
    """Fit a PII tagger once per session on a corpus that includes the edge-case rows."""
    return fit_tagger(documents(spark, [*map(prose, range(100, 300)), *EDGE_CASE_ROWS]))
