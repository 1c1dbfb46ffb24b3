"""The nearest companies of each client, found block by block."""

import numpy as np
import pyarrow as pa
import pytest
from billmesh.plans import recommend


def test_search_writes_no_profiles(spark, sf001, monkeypatch):
    monkeypatch.setattr(recommend.rec, "client_profiles", lambda *_: pytest.fail("whole profiles were made"))
    assert recommend.nearest_companies(spark, sf001).count() > 0
