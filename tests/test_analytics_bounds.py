"""Jobs without an exact SQL statement, checked against brute-force results and stated bounds."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.plans import analysis_jobs as aj
from tests.conftest import duckdb_rows

TABLES = ["trip_log"]


def _silver_pairs(data_dir):
    from ridelake.plans.reference_sql import silver_cte

    _, rows = duckdb_rows(
        f"WITH {silver_cte()} SELECT DATA_INICIO, LOCAL_INICIO, LOCAL_FIM, DISTANCIA FROM silver", data_dir, TABLES
    )
    return rows


def _fold(v):
    if v is None:
        return None
    d = unicodedata.normalize("NFKD", v)
    return "".join(c for c in d if not unicodedata.category(c).startswith("M")).strip().lower()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_label_spellings(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, rows = duckdb_rows("SELECT CATEGORIA, PROPOSITO FROM trip_log", data_dir, TABLES)
    expected = Counter()
    for cat, purpose in rows:
        expected[("CATEGORIA", cat)] += 1
        expected[("PROPOSITO", purpose)] += 1
    got = aj.label_spellings_job(spark, data_dir).collect()
    assert {(r["column_name"], r["value"]): r["n_rows"] for r in got} == dict(expected)
    for r in got:
        assert r["folded"] == _fold(r["value"])
    assert _fold("Negócio") == _fold("Negocio") == _fold("NEGOCIO") == "negocio"


def test_approx_distinct_places_within_five_percent(spark, small_dir):
    exact_o, exact_d = defaultdict(set), defaultdict(set)
    for day, o, d, _ in _silver_pairs(small_dir):
        if o is not None:
            exact_o[day].add(o)
        if d is not None:
            exact_d[day].add(d)
    days = {r[0] for r in _silver_pairs(small_dir)}
    got = {r["DT_REFE"]: r for r in aj.approx_distinct_places_job(spark, small_dir).collect()}
    assert set(got) == days
    for day in days:
        assert abs(got[day]["n_origins"] - len(exact_o[day])) <= 0.05 * len(exact_o[day])
        assert abs(got[day]["n_destinations"] - len(exact_d[day])) <= 0.05 * len(exact_d[day])


def test_approx_quantiles_positions(spark, small_dir):
    per_day = defaultdict(list)
    for day, _, _, dist in _silver_pairs(small_dir):
        if dist is not None:
            per_day[day].append(dist)
    got = {r["DT_REFE"]: r for r in aj.approx_distance_quantiles_job(spark, small_dir).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = values[max(0, target - 1 - slack) : min(n, target + slack)]
            assert got[day][name] in allowed


def test_heavy_origins(spark, small_dir):
    rows = _silver_pairs(small_dir)
    total = len(rows)
    counts = Counter(o for _, o, _, _ in rows if o is not None)
    got = {r["LOCAL_INICIO"]: r["n_trips_est"] for r in aj.approx_top_origins_job(spark, small_dir).collect()}
    for origin, c in counts.items():
        if c >= 0.05 * total:
            assert origin in got
        if c < 0.04 * total:
            assert origin not in got
    for origin, est in got.items():
        assert abs(est - counts[origin]) <= 0.01 * total
    assert "Terminal Veradel" in got


def _places_and_edges(data_dir):
    places, edges = set(), Counter()
    for _, o, d, _ in _silver_pairs(data_dir):
        o_ok = o is not None and o != ""
        d_ok = d is not None and d != ""
        if o_ok:
            places.add(o)
        if d_ok:
            places.add(d)
        if o_ok and d_ok:
            edges[(o, d)] += 1
    return places, edges


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    places, edges = _places_and_edges(data_dir)
    parent = {p: p for p in places}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in places:
        groups[find(p)].append(p)
    expected = {}
    for members in groups.values():
        smallest = min(members)
        for p in members:
            expected[p] = (smallest, len(members))
    got = {r["place"]: (r["component"], r["component_size"]) for r in aj.place_components_job(spark, data_dir).collect()}
    assert got == expected


def test_place_rank_matches_power_iteration(spark, small_dir):
    places, edges = _places_and_edges(small_dir)
    names = sorted(places)
    index = {p: i for i, p in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for (a, _), w in edges.items():
        out[index[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * rank[out == 0].sum() / n
        for (a, b), w in edges.items():
            nxt[index[b]] += 0.85 * rank[index[a]] * w / out[index[a]]
        if np.abs(nxt - rank).sum() < 1e-13:
            rank = nxt
            break
        rank = nxt
    got = {r["place"]: r["rank"] for r in aj.place_rank_job(spark, small_dir).collect()}
    assert set(got) == set(names)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for p, i in index.items():
        assert got[p] == pytest.approx(rank[i], rel=1e-4)


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_purpose_prediction_auc(spark, mid_dir):
    rows = aj.purpose_prediction_job(spark, mid_dir).select("label", "p_meeting").collect()
    labels = np.array([r["label"] for r in rows])
    scores = np.array([r["p_meeting"] for r in rows])
    assert ((scores >= 0) & (scores <= 1)).all()
    if len(rows) >= 2000:
        order = scores.argsort()
        ranks = np.empty(len(scores))
        ranks[order] = np.arange(1, len(scores) + 1)
        pos = labels == 1
        auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
        assert auc >= 0.70


def test_distance_imputation_error(spark, mid_dir):
    rows = aj.distance_imputation_job(spark, mid_dir).select("DISTANCIA", "predicted").collect()
    assert all(r["predicted"] > 0 for r in rows)
    if len(rows) >= 2000:
        errors = sorted(abs(r["predicted"] - r["DISTANCIA"]) / r["DISTANCIA"] for r in rows)
        assert float(np.median(errors)) <= 0.30


def test_demand_forecast_shape(spark, small_dir):
    rows = aj.daily_demand_forecast_job(spark, small_dir).collect()
    assert len(rows) == 14
    days = sorted(r["DT_REFE"] for r in rows)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(r["forecast"] >= 0 for r in rows)
