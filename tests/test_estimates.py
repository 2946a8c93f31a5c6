"""Approximate jobs stay within their error bounds on the stored tables."""

import math

import pytest

from streamlens.plans import feed, progress
from tests.conftest import data_dir, duck

DATASETS = ["sf0.01", "odd"]


def within(est, exact, rel):
    return est == exact if exact <= 10 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_flights_by_country(spark, dataset):
    folder = data_dir(dataset)
    exact = dict(duck(folder, feed.FLIGHTS_BY_COUNTRY_SQL))
    got = {r.country: r.flights for r in feed.approx_flights_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[c], exact[c], 0.10) for c in exact)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_flights_per_window(spark, dataset):
    folder = data_dir(dataset)
    sql = feed.FLIGHTS_BY_COUNTRY_WINDOW_SQL.replace(
        "country, count(DISTINCT callsign) AS flights FROM k GROUP BY s, country",
        "count(DISTINCT callsign) AS flights FROM k GROUP BY s")
    exact = {r[0]: r[2] for r in duck(folder, sql)}
    got = {r.window_start: r.flights for r in feed.approx_flights_per_window(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[w], exact[w], 0.10) for w in exact)


def ranks_ok(values, got, p):
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(p * n)
    lo = ordered.index(got) + 1
    hi = n - ordered[::-1].index(got)
    return got in ordered and (abs(lo - target) <= 0.01 * n or abs(hi - target) <= 0.01 * n
                               or lo <= target <= hi)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_velocity_quantiles(spark, dataset):
    folder = data_dir(dataset)
    vals = duck(folder, f"WITH {feed.PARSED_FEED_CTE} SELECT country, velocity FROM p "
                        "WHERE velocity IS NOT NULL AND NOT isnan(velocity)")
    by_country = {}
    for c, v in vals:
        by_country.setdefault(c, []).append(v)
    got = feed.approx_velocity_quantiles(spark, folder).collect()
    assert {r.country for r in got} == set(by_country)
    for r in got:
        values = by_country[r.country]
        assert r.messages == len(values) and r.p50 <= r.p95
        assert ranks_ok(values, r.p50, 0.5) and ranks_ok(values, r.p95, 0.95)


def test_batch_latency_percentiles(spark):
    folder = data_dir("sf0.01")
    m = duck(folder, progress.PROGRESS_METRICS_SQL)
    by_name = {}
    for r in m:
        by_name.setdefault(r[2], []).append(r[8])
    got = progress.batch_latency_percentiles(spark, folder).collect()
    assert {r.name for r in got} == set(by_name)
    for r in got:
        values = by_name[r.name]
        assert r.batches == len(values) and r.p50_ms <= r.p95_ms
        assert ranks_ok(values, r.p50_ms, 0.5) and ranks_ok(values, r.p95_ms, 0.95)
