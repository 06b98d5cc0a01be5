"""Predicted friendships: who is suggested, in which order, and how many suggestions come true."""

import math
import posixpath

import pytest
from friendmesh.plans import jobs


def test_predictions_beat_recommendations(spark, test_data_dir):
    folder = posixpath.join(test_data_dir, "sf0.001")
    hits = {r.method: r.hits for r in jobs.friendship_prediction_hits(spark, folder).collect()}
    assert hits["learned"] >= 2 * hits["mutual friends"] and hits["learned"] > 0
