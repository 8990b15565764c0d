"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from shelfmart.llm.queries import standard_ranks
from shelfmart.llm.tables import read_documents
from shelfmart.llm.vocabulary import Ranks


@pytest.fixture(scope="session")
def ranks() -> Ranks:
    return standard_ranks()


@pytest.fixture(scope="session")
def corpus_texts(spark, shop_archive) -> dict[int, str]:
    return dict(read_documents(spark, shop_archive).select("doc_id", "text").collect())
