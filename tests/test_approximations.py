"""Jobs without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

from callscope.plans import analytics, report_sql, analytics_sql
from helpers import data_dir, duck


def test_identity_groups_equal_union_find(spark):
    folder = data_dir("odd")
    got = {(r.meeting_uuid, r.slot): r.person_key for r in analytics.participant_identity_groups(spark, folder).collect()}
    rows = duck(folder).execute(analytics_sql.PARTICIPANT_IDENTITY_GROUPS_CHECK).fetchall()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uuid, slot, account, mac in rows:
        node = ("n", uuid, slot)
        find(node)
        for key in (("i", account), ("m", mac)):
            if key[1] is not None:
                a, b = find(node), find(key)
                if a != b:
                    parent[a] = b
    members = defaultdict(list)
    for uuid, slot, _, _ in rows:
        members[find(("n", uuid, slot))].append((uuid, slot))
    want = {}
    for group in members.values():
        label = min((f"{u}#{s}" for u, s in group), key=lambda t: t.encode("utf-8"))
        for m in group:
            want[m] = label
    assert got == want


def test_metric_quantiles_within_rank_error(spark):
    folder = data_dir("odd")
    got = analytics.metric_quantiles(spark, folder).collect()
    values = duck(folder).execute(
        f"WITH {report_sql.SAMPLES} SELECT r.metric_key, r.value FROM reading_values r "
        "SEMI JOIN (SELECT DISTINCT metric_key FROM qos_stats) k USING (metric_key) WHERE r.valid"
    ).fetchall()
    by_key = defaultdict(list)
    for key, value in values:
        by_key[key].append(value)
    assert {r.metric_key for r in got} == set(by_key)
    for r in got:
        xs = sorted(by_key[r.metric_key])
        n = len(xs)
        assert r.readings == n
        assert r.p50 <= r.p90 <= r.p99
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < p)
            at_most = sum(1 for x in xs if x <= p)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
            assert p in xs


def test_monthly_accounts_estimate_within_bounds(spark):
    folder = data_dir("odd")
    got = {r.month: r for r in analytics.approx_monthly_participants(spark, folder).collect()}
    exact = duck(folder).execute(
        analytics_sql._WITH_PARTICIPANTS
        + " SELECT CAST(date_trunc('month', start_time) AS DATE), count(*), count(DISTINCT id)"
        " FROM mwp WHERE slot IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, signins, accounts in exact:
        r = got[month]
        assert r.signins == signins
        if accounts < 100:
            assert r.accounts_est == accounts
        else:
            assert abs(r.accounts_est - accounts) <= 0.05 * accounts
