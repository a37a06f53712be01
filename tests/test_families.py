"""Jobs over all audio-feature families, and genres predicted for unlabelled tracks."""

from __future__ import annotations

import pytest

from encore.plans import classify, genres
from tests.conftest import data_dir


def test_every_complete_track_is_either_labelled_or_predicted(spark):
    d = data_dir("odd")
    predicted = classify.label_unlabelled_tracks(spark, d).collect()
    labelled = genres.labelled_df(spark, d).select("track_id", "genre").collect()
    tracks, known = {r.track_id for r in predicted}, {r.track_id for r in labelled}
    labels = {r.genre for r in labelled}
    assert len(tracks) == len(predicted) and not tracks & known
    assert tracks | known == {r.track_id for r in genres.complete_tracks(spark, d).collect()}
    assert all(r.genre in labels and r.probability >= 1 / len(labels) for r in predicted)
