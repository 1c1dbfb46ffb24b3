"""Feature document and index round trips."""

import json
import os

import pytest

from billmesh.plans import jobs, model
from billmesh.storage import new_workspace


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_feature_lines_round_trip(spark, sf0001):
    exported = jobs.export_feature_document(spark, sf0001)
    features = model.company_features(spark, sf0001)
    assert rows(exported.drop("vector_dimension")) == rows(features)
    widths = {r.vector_dimension for r in exported.collect()}
    assert widths == {len(exported.first().co_occurrence_vector) + 4}


def test_index_from_document_equals_index(spark, sf0001):
    assert rows(jobs.feature_document_roundtrip(spark, sf0001)) == rows(model.vector_index(spark, sf0001))
