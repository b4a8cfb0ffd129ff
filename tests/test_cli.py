"""The command line builds, audits, loads days and runs jobs."""

from __future__ import annotations

import os
from starmart.session import CLUSTER_SETTINGS


def test_cluster_settings_are_runtime_sql_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    try:
        for key, value in CLUSTER_SETTINGS.items():
            assert spark.conf.isModifiable(key), key
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
