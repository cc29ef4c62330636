"""Graph and model jobs: brute-force answers and made-up graphs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows
from playmart.jobs import insights
from playmart.jobs.star import PLAYS_SQL

EDGES_SQL = (
    "WITH p AS (SELECT sessionId, userID, artist, lead(artist) OVER (PARTITION BY sessionId, userID "
    "ORDER BY CAST(itemInSession AS BIGINT) NULLS FIRST, ts NULLS FIRST, artist NULLS FIRST) AS nxt "
    f"FROM ({PLAYS_SQL}) WHERE artist IS NOT NULL) "
    "SELECT artist, nxt, count(*) FROM p WHERE nxt IS NOT NULL AND artist <> nxt GROUP BY 1, 2")
NODES_SQL = f"SELECT DISTINCT artist FROM ({PLAYS_SQL}) WHERE artist IS NOT NULL"


def _pagerank(nodes, edges, d=0.85):
    idx = {a: i for i, a in enumerate(sorted(nodes))}
    n = len(idx)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    sinks = out == 0
    m[:, ~sinks] /= out[~sinks]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (m @ r + r[sinks].sum() / n)
    return {a: r[i] for a, i in idx.items()}


def test_transition_rank_matches_power_iteration(spark):
    d = data_dir("sf0.001")
    expected = _pagerank([r[0] for r in duck_rows(d, NODES_SQL)], duck_rows(d, EDGES_SQL))
    got = {r["artist"]: r["rank"] for r in insights.artist_transition_rank(spark, d).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[a] - expected[a]) for a in got) < 1e-9


def all_similar_pairs(found) -> dict:
    """The similarity of all pairs of artists that classes and pairs of classes stand for."""
    from itertools import combinations, product
    rows, classes = found.collect(), {}
    for r in rows:
        for end in ("artist_a", "artist_b")[:1 if r["same_listeners"] else 2]:
            classes.setdefault(r[end], {r[end]})
        if r["same_listeners"]:
            classes[r["artist_a"]].add(r["artist_b"])
    pairs = {p: 1.0 for members in classes.values() for p in combinations(sorted(members), 2)}
    for r in rows:
        if not r["same_listeners"]:
            pairs |= {tuple(sorted(p)): r["est_jaccard"] for p in product(classes[r["artist_a"]], classes[r["artist_b"]])}
    return pairs


def test_recommendations_are_unplayed_and_ranked(spark):
    d = data_dir("sf0.001")
    recs = insights.recommend_artists(spark, d).collect()
    played = {(r[0], r[1]) for r in duck_rows(d, "SELECT DISTINCT userID, artist_id FROM (" +
                                                    insights_fact_sql() + ")")}
    per_user: dict = {}
    for r in recs:
        assert (r["user_id"], r["artist_id"]) not in played
        per_user.setdefault(r["user_id"], []).append(r["rank"])
    assert per_user and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per_user.values())


def insights_fact_sql() -> str:
    from playmart.jobs.star import FACT_ROWS_SQL
    return FACT_ROWS_SQL.replace("p.userID AS user_id", "p.userID AS userID")


def test_clusters_and_upgrade_scores_cover_users(spark):
    d = data_dir("sf0.001")
    clusters = insights.user_taste_clusters(spark, d).collect()
    users = [r["user_id"] for r in clusters]
    assert len(users) == len(set(users)) and all(0 <= r["cluster"] < 6 for r in clusters)
    scores = insights.predict_paid_upgrade(spark, d).collect()
    ids = [r["user_id"] for r in scores]
    assert len(ids) == len(set(ids)) and all(0.0 <= r["p_upgrade"] <= 1.0 for r in scores)
    assert {r["split"] for r in scores} <= {"train", "test"}


@pytest.mark.parametrize("folder", ["odd"])
def test_similar_artists_runs_on_odd_rows(spark, folder):
    rows = insights.approx_similar_artists(spark, data_dir(folder)).collect()
    assert all(r["artist_a"] < r["artist_b"] and 0.5 <= r["est_jaccard"] <= 1.0 for r in rows)


def test_upgrade_model_learns_a_planted_signal(spark):
    import datetime as dt

    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from playmart.operators.models import predict_paid_upgrade
    from playmart.schemas import STAGING_EVENTS
    # Made-up staged events: users who open the upgrade page often convert later.
    base = dt.datetime(2026, 3, 1)
    rows = []
    for user in range(1, 401):
        eager = user % 2 == 0
        for i in range(12):
            page = "Upgrade" if eager and i % 2 == 0 else "NextSong"
            rows.append(dict(page=page, level="free", userID=user, sessionId=user, ts=base + dt.timedelta(minutes=i),
                             artist="a", song="s", length=200.0, itemInSession=str(i)))
        if eager:
            rows.append(dict(page="NextSong", level="paid", userID=user, sessionId=user,
                             ts=base + dt.timedelta(days=2), artist="a", song="s", length=200.0, itemInSession="99"))
    full = [tuple(r.get(f.name) for f in STAGING_EVENTS.fields) for r in rows]
    events = spark.createDataFrame(full, STAGING_EVENTS)
    scored = predict_paid_upgrade(events).where(F.col("split") == "test") \
        .withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_upgrade", labelCol="label").evaluate(scored)
    assert scored.count() > 50 and auc > 0.9


def test_recommendations_recover_held_out_artists(spark):
    from playmart.operators.models import recommend_artists
    # Made-up plays: two taste groups with disjoint artists; each user's
    # play of one artist of its group is held out.
    rows, hidden = [], {}
    for user in range(1, 61):
        group = [f"G{user % 2}A{i}" for i in range(12)]
        hidden[user] = group[user % 12]
        rows += [(user, a) for a in group if a != hidden[user] for _ in range(3)]
    fact = spark.createDataFrame(rows, "user_id int, artist_id string")
    recs = recommend_artists(fact, k=3).collect()
    hits = sum(1 for r in recs if hidden[r["user_id"]] == r["artist_id"])
    assert hits >= 0.8 * len(hidden)


def test_taste_clusters_separate_planted_groups(spark):
    from playmart.operators.models import user_taste_clusters
    # Made-up plays: three groups of users, each playing only its own artists.
    rows = [(u, f"G{u % 3}A{i}", "free") for u in range(1, 91) for i in range(4) for _ in range(2)]
    fact = spark.createDataFrame(rows, "user_id int, artist_id string, level string")
    got = {r["user_id"]: r["cluster"] for r in user_taste_clusters(fact, clusters=3).collect()}
    by_group = {g: {got[u] for u in got if u % 3 == g} for g in range(3)}
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 3


def test_similar_artists_recall_against_exact_jaccard(spark):
    from itertools import combinations

    from playmart.jobs.star import FACT_ROWS_SQL
    d = data_dir("sf0.01")
    rows = duck_rows(d, f"SELECT DISTINCT user_id, artist_id FROM ({FACT_ROWS_SQL}) "
                        "WHERE user_id IS NOT NULL AND artist_id IS NOT NULL")
    sets: dict = {}
    for u, a in rows:
        sets.setdefault(a, set()).add(u)
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2)}
    got = all_similar_pairs(insights.approx_similar_artists(spark, d))
    strong = [p for p, j in exact.items() if j >= 0.8]
    assert all(p in got for p in strong)
    assert all(abs(got[p] - exact[p]) <= 0.25 for p in got)


def test_upgrade_features_end_at_the_cutoff(spark):
    import datetime as dt

    from playmart.operators.models import upgrade_features
    from playmart.schemas import STAGING_EVENTS
    # Made-up staged events: user 1 upgrades after the cut-off, user 2 before it, user 3 never.
    day = lambda n: dt.datetime(2026, 3, n)
    seen = [(1, "free", day(1)), (1, "free", day(2)), (2, "free", day(1)), (2, "paid", day(3)), (3, "free", day(2))]
    later = [(1, "paid", day(6)), (3, "free", day(7)), (3, "free", day(8))]

    def features(rows):
        full = [tuple({"page": "NextSong", "level": level, "userID": user, "sessionId": 1, "ts": ts, "artist": "a",
                       "length": 9.0}.get(f.name) for f in STAGING_EVENTS.fields) for user, level, ts in rows]
        found = upgrade_features(spark.createDataFrame(full, STAGING_EVENTS), cutoff=day(5))
        return {r["user_id"]: (r["label"], tuple(r.asDict()[c] for c in sorted(r.asDict()) if c != "label")) for r in found.collect()}

    short, whole = features(seen), features(seen + later)
    assert set(whole) == {1, 3} and [whole[u][0] for u in (1, 3)] == [1, 0]
    assert {u: x[1] for u, x in short.items()} == {u: x[1] for u, x in whole.items()}
