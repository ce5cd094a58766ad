"""Temporarily override Spark session settings in tests."""

from contextlib import contextmanager

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DAYLIGHT_SAVING_ZONE = {"spark.sql.session.timeZone": "America/New_York"}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
