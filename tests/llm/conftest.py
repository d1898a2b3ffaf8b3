from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sf01(sf001) -> str:
    """A larger set of the same tables, where models are tested on held-out rows."""
    return os.path.join(os.path.dirname(sf001), "sf0.1")
