"""Jobs whose results SQL does not state: sketches within their error bounds,
graph components against a brute-force union-find, round trips through the
raw layer, and load, resume and incremental runs against one-shot runs."""

from __future__ import annotations

import datetime
import json
import math
import os

import pytest

from tests.oracle import duck
from tracklake import model, workspace
from tracklake.plans import artists, normalize, reports, serving


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def test_approx_artist_reach_within_bound(spark, root):
    exact = {r.artist_id: r.n_playlists for r in artists.artist_playlist_reach(spark, root).collect()}
    approx = {r.artist_id: r.approx_playlists for r in artists.approx_artist_reach(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)


def test_approx_distinct_songs_within_bound(spark, root):
    con = duck(root)
    exact = dict(
        con.execute(
            "SELECT playlist_id, count(DISTINCT i.track.id) FROM "
            "(SELECT playlist_id, unnest(items) AS i FROM playlist_pages) GROUP BY 1"
        ).fetchall()
    )
    rows = dict(con.execute("SELECT playlist_id, count(*) FROM playlist_pages GROUP BY 1").fetchall())
    got = reports.approx_distinct_songs_per_playlist(spark, root).collect()
    assert {r.playlist_id for r in got} == set(rows)
    for r in got:
        assert r.n_rows == rows[r.playlist_id]
        e = exact.get(r.playlist_id, 0)
        assert abs(r.approx_songs - e) <= max(2, 0.05 * e)


def test_approx_duration_quantiles_rank_error(spark, root):
    con = duck(root)
    values: dict[str, list[int]] = {}
    for p, d in con.execute(
        "SELECT playlist_id, i.track.duration_ms FROM (SELECT playlist_id, unnest(items) AS i FROM playlist_pages) "
        "WHERE i.track.duration_ms IS NOT NULL"
    ).fetchall():
        values.setdefault(p, []).append(d)
    got = reports.approx_duration_quantiles(spark, root).collect()
    assert {r.playlist_id for r in got} == set(values)
    for r in got:
        v = sorted(values[r.playlist_id])
        n = len(v)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_approx_top_songs_bounds(spark, root):
    con = duck(root)
    counts = dict(
        con.execute(
            "SELECT i.track.id, count(*) FROM (SELECT unnest(items) AS i FROM playlist_pages) "
            "WHERE i.track.id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r.song_id: r.est_count for r in reports.approx_top_songs(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.002 * n:
            assert s in got
        if c < 0.001 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.0005 * n


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    return {v: (min(m), len(m)) for m in members.values() for v in m}


def test_collab_components_match_union_find(spark, root):
    edges = [(r.artist_a, r.artist_b) for r in artists.artist_collab_edges(spark, root).collect()]
    got = {r.artist_id: (r.component, r.component_size) for r in artists.artist_collab_components(spark, root).collect()}
    expected = _union_find(list(got), edges)
    assert got == expected
    vertices = {r.artist_id for r in artists.artist_song_counts(spark, root).select("artist_id").collect()}
    assert set(got) == vertices


def test_components_on_a_long_chain(spark):
    from tracklake.operators.graph import connected_components

    # A made-up path graph 0-1-2-...-63 plus an isolated vertex.
    ids = [f"v{i:03d}" for i in range(64)] + ["z"]
    vertices = spark.createDataFrame([(v,) for v in ids], "id string")
    edges = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(63)], "src string, dst string")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {**{v: "v000" for v in ids[:64]}, "z": "z"}


def test_normalize_snapshots_keys_match_json_paths(spark, root):
    con = duck(root)
    valid = (
        "SELECT body FROM landed_documents WHERE json_valid(body) AND json_type(body) = 'OBJECT' "
        "AND json_type(body, '$.items') IN ('ARRAY', 'NULL')"
    )
    want = set()
    for table, path in (
        ("song", "$.items[*].track.id"),
        ("album", "$.items[*].track.album.id"),
        ("artist", "$.items[*].track.artists[*].id"),
    ):
        rows = con.execute(f"SELECT DISTINCT unnest(json_extract_string(body, '{path}')) FROM ({valid})").fetchall()
        keys = {r[0] for r in rows}
        if table != "album":
            keys.discard(None)
        want |= {(table, k) for k in keys}
    has_items = con.execute(
        f"SELECT count(*) FROM ({valid}) WHERE coalesce(json_array_length(body, '$.items'), 0) > 0 "
        "AND len(json_extract_string(body, '$.items[*].track.album.id')) < json_array_length(body, '$.items')"
    ).fetchone()[0]
    got = {(r.table_name, r.row_key) for r in normalize.normalize_snapshots(spark, root).collect()}
    if has_items:
        want.add(("album", None))
    assert got == want


def test_incremental_equals_one_shot(spark, root):
    one_shot = {(r.table_name, r.row_key) for r in normalize.normalize_snapshots(spark, root).collect()}
    rows = serving.incremental_normalize(spark, root).collect()
    keys = [(r.table_name, r.row_key) for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == one_shot


def test_load_outcomes_and_rerun(spark, root):
    report = serving.load_serving_tables(spark, root).collect()
    keys = [(r.table_name, r.row_key) for r in report]
    assert len(keys) == len(set(keys))
    known = {t: {r[0] for r in serving.read_known(spark, root, t).select(model.TABLES_BY_NAME[t].key).collect()} for t in ("artist", "album", "song")}
    for r in report:
        if r.outcome == "loaded":
            assert r.reason is None and r.row_key is not None and r.row_key not in known[r.table_name]
        else:
            assert r.outcome == "rejected" and r.reason
        if r.reason == "already_loaded":
            assert r.row_key in known[r.table_name]

    folder = workspace.new_folder(spark, "test_rerun")
    seed = serving.known_seed(spark, root)
    srv = serving.open_serving(spark, folder, serving.namespace_for(folder), seed)
    batch = serving.landed_batch(spark, root, folder)
    first = {(r.table_name, r.row_key): r.outcome for r in serving.load(spark, batch, srv, "a", skip_known=True).collect()}
    sizes = {t: srv.table(spark, t).count() for t in ("artist", "album", "song")}
    second = {(r.table_name, r.row_key): r.outcome for r in serving.load(spark, batch, srv, "b", skip_known=True).collect()}
    assert {k for k, v in first.items() if v == "loaded"} <= {k for k, v in second.items() if v == "skipped"}
    assert "loaded" not in second.values()
    assert sizes == {t: srv.table(spark, t).count() for t in ("artist", "album", "song")}


def test_strict_load_fails_before_writing(spark, root):
    folder = workspace.new_folder(spark, "test_strict")
    seed = serving.known_seed(spark, root)
    srv = serving.open_serving(spark, folder, serving.namespace_for(folder), seed)
    batch = serving.landed_batch(spark, root, folder)
    before = srv.table(spark, "artist").count()
    with pytest.raises(ValueError):
        serving.load(spark, batch, srv, "strict", strict=True)
    assert srv.table(spark, "artist").count() == before


def test_resume_equals_uninterrupted(spark, root):
    folder = workspace.new_folder(spark, "test_resume")
    known = serving.known_seed(spark, root)
    srv = serving.open_serving(spark, folder, serving.namespace_for(folder), known)
    batch = serving.landed_batch(spark, root, folder)
    serving.load(spark, batch, srv, "x")
    whole = {tuple(r) for r in serving.final_state(spark, srv, known).collect()}
    resumed = [tuple(r) for r in serving.resume_interrupted_load(spark, root).collect()]
    assert len(resumed) == len(set(resumed))
    assert set(resumed) == whole


def test_create_serving_tables_is_idempotent(spark, root):
    cols = serving.create_serving_tables(spark, root).orderBy("table_name", "ordinal").collect()
    assert [(c.table_name, c.column_name, c.data_type) for c in cols if c.table_name == "album"] == [
        ("album", "album_id", "string"),
        ("album", "album_name", "string"),
        ("album", "release_date", "date"),
        ("album", "total_tracks", "bigint"),
        ("album", "url", "string"),
    ]
    assert {(c.table_name, c.column_name) for c in cols if c.is_key} == {
        ("artist", "artist_id"),
        ("album", "album_id"),
        ("song", "song_id"),
    }
    folder = workspace.new_folder(spark, "test_create")
    ns = serving.namespace_for(folder)
    seed = serving.known_seed(spark, root)
    srv = serving.open_serving(spark, folder, ns, seed)
    n = srv.table(spark, "song").count()
    serving.open_serving(spark, folder, ns, seed)
    assert srv.table(spark, "song").count() == n == seed["song"].count()


def test_popularity_model_scores_every_song_and_generalizes(spark, sf):
    from tracklake.plans import popularity

    scored = popularity.popularity_model(spark, sf)
    rows = scored.collect()
    songs = {
        r[0]
        for r in duck(sf)
        .execute(
            "SELECT DISTINCT i.track.id FROM (SELECT unnest(items) AS i FROM playlist_pages) "
            "WHERE i.track.id IS NOT NULL AND i.track.popularity IS NOT NULL"
        )
        .fetchall()
    }
    assert {r.song_id for r in rows} == songs
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert train and test
    mean = sum(r.popularity for r in train) / len(train)

    def rmse(part, pred):
        return math.sqrt(sum((r.popularity - pred(r)) ** 2 for r in part) / len(part))

    # Held-out error is no worse than always predicting the training mean.
    assert rmse(test, lambda r: r.prediction) <= 1.02 * rmse(test, lambda r: mean)


def test_similar_sets_exact_with_a_hot_member(spark):
    import random

    from tracklake.plans.overlap import similar_sets

    # Made-up sets: song "hot" is in every set, the rest drawn from a skewed pool.
    rng = random.Random(11)
    pool = [f"s{i:03d}" for i in range(120)]
    weights = [1.0 / (i + 1) for i in range(len(pool))]
    sets = {}
    for p in range(80):
        size = rng.choice([1, 2, 3, 5, 8, 13, 30])
        sets[f"p{p:02d}"] = set(rng.choices(pool, weights, k=size)) | {"hot"}
    rows = [(p, s) for p, members in sets.items() for s in members]
    df = spark.createDataFrame(rows, "playlist_id string, song_id string")
    got = {(r.playlist_a, r.playlist_b): (r.n_shared, round(r.jaccard, 12)) for r in similar_sets(df).collect()}
    want = {}
    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            n = len(sets[a] & sets[b])
            j = n / len(sets[a] | sets[b])
            if n >= 3 and j >= 0.1:
                want[(a, b)] = (n, round(j, 12))
    assert got == want
    assert want


def test_popularity_versions_across_day_boundaries(spark):
    import datetime as dt
    import random

    from tracklake.plans.reports import popularity_versions

    # Made-up observations: one hot song seen 600 times over 40 days, two quiet ones,
    # popularity drifting slowly so runs of equal values cross midnight.
    rng = random.Random(5)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for song, n in (("hot", 600), ("a", 7), ("b", 1)):
        pop = 50
        for i in range(n):
            if rng.random() < 0.2:
                pop += rng.choice([-1, 1])
            t = start + dt.timedelta(hours=rng.randrange(24 * 40))
            rows.append((song, pop, t, rng.randrange(3), rng.randrange(4)))
    # Ties on fetched_at are broken by page_uid then pos; drop exact key duplicates.
    rows = list({(s, t, u, p): (s, pop, t, u, p) for s, pop, t, u, p in rows}.values())
    df = spark.createDataFrame(rows, "song_id string, popularity bigint, fetched_at timestamp, page_uid bigint, pos int")
    got = sorted(tuple(r) for r in popularity_versions(df).collect())

    want = []
    for song in ("hot", "a", "b"):
        obs = sorted((r for r in rows if r[0] == song), key=lambda r: (r[2], r[3], r[4]))
        starts = [o for i, o in enumerate(obs) if i == 0 or obs[i - 1][1] != o[1]]
        for v, o in enumerate(starts, start=1):
            nxt = starts[v][2] if v < len(starts) else None
            want.append((song, v, o[1], o[2], nxt, nxt is None))
    assert got == sorted(want)


def test_page_filter_paths_agree(spark, sf):
    from tracklake.operators import runs as R

    _, chosen = R.complete_run_pages(spark, sf, latest_only=False)
    n = chosen.count()
    others = R.read_copies(spark, sf).count() - n
    assert 0 < others < n - 1

    def entries(max_rows):
        e = R.selected_entries(spark, sf, chosen, ["items.track.id"], max_rows=max_rows)
        return sorted(tuple(r) for r in e.select("page_uid", "pos", "run_id", "page_no", "item.track.id").collect())

    # Broadcast of the chosen ids, broadcast of the other ids, and a shuffle join.
    by_ids, by_others, by_shuffle = entries(n), entries(n - 1), entries(0)
    assert by_ids == by_others == by_shuffle
    assert len(by_ids) > 0


def test_artist_behind_a_first_credit_without_id(spark, tmp_path):
    # A made-up page: "x" is only credited behind an artist without id, "y" also leads.
    credits = "array(named_struct('id', {0}), named_struct('id', '{1}'))"
    items = ", ".join(f"named_struct('track', named_struct('id', '{i}', 'artists', {credits.format(a, b)}))" for i, a, b in [("s1", "cast(null as string)", "x"), ("s2", "'y'", "x"), ("s3", "cast(null as string)", "y")])
    spark.sql(f"SELECT 1L AS page_uid, 'p' AS playlist_id, array({items}) AS items").write.parquet(str(tmp_path / "playlist_pages.parquet"))
    assert artists.orphan_artists(spark, str(tmp_path)).collect() == [("x", 2)]
