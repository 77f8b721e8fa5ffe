"""Tests that jobs apply their tuning config to an externally created Spark session."""

from __future__ import annotations

from rowgauge.session import TUNING_CONFIG
from rowgauge.sources.output import OutputFolder


def test_commit_temporarily_applies_tuning_config_to_unset_keys(spark, tmp_path):
    session, (unset_key, overridden_key) = spark.newSession(), TUNING_CONFIG
    session.conf.set(overridden_key, "7")
    with OutputFolder(session, str(tmp_path)).commit():
        assert [session.conf.get(key) for key in TUNING_CONFIG] == [
            TUNING_CONFIG[unset_key],
            "7",
        ]
    assert [session.conf.get(key, None) for key in TUNING_CONFIG] == [None, "7"]
