"""Results that must not depend on session settings, and plan shapes."""

from __future__ import annotations

import contextlib
import io

import pytest

from tracklake.plans import lookups, normalize


def rows(df) -> list:
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


@contextlib.contextmanager
def session_conf(spark, key, value):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


@pytest.mark.parametrize(
    "build", [normalize.songs_from_pages, normalize.albums_from_pages, lookups.release_dates]
)
def test_same_result_with_ansi_on_and_off(spark, sf, build):
    with session_conf(spark, "spark.sql.ansi.enabled", "true"):
        on = rows(build(spark, sf))
    with session_conf(spark, "spark.sql.ansi.enabled", "false"):
        off = rows(build(spark, sf))
    assert on == off


@pytest.mark.parametrize("build", [normalize.songs_from_pages, lookups.run_snapshot_names, lookups.added_dates])
def test_same_result_in_any_session_time_zone(spark, sf, build):
    utc = rows(build(spark, sf))
    with session_conf(spark, "spark.sql.session.timeZone", "Pacific/Kiritimati"):
        far = rows(build(spark, sf))
    assert far == utc


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "build", [normalize.songs_from_pages, normalize.albums_from_pages, normalize.artists_from_pages]
)
def test_tables_shuffle_once_and_stay_in_the_jvm(spark, sf, build):
    plan = _plan(build(spark, sf))
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_max" in plan


def test_page_reads_are_pruned(spark, sf):
    plan = _plan(normalize.songs_from_pages(spark, sf))
    assert "explicit" not in plan and "track_number" not in plan and "is_local" not in plan
