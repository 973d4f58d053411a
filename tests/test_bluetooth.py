import numpy as np
import pandas as pd
import pytest

from sensekit.operators.bluetooth import bluetooth_device_features, bluetooth_ownership


def _lloyd(x, seeds, iters=300, tol=1e-4):
    c = np.array(seeds, dtype=float)
    t = x.var() * tol
    for _ in range(iters):
        lab = np.argmin((x[:, None] - c[None, :]) ** 2, axis=1)
        new = np.array([x[lab == i].mean() if (lab == i).any() else c[i] for i in range(len(c))])
        shift = ((new - c) ** 2).sum()
        c = new
        if shift <= t:
            break
    lab = np.argmin((x[:, None] - c[None, :]) ** 2, axis=1)
    return lab, c, ((x - c[lab]) ** 2).sum()


def _expected_own(freq):
    out = {}
    for pid, g in freq.groupby("pid"):
        r, d, s = g["scans"] / g["days"], g["days"].astype(float), g["scans"].astype(float)
        if min(r.std(ddof=0), d.std(ddof=0), s.std(ddof=0)) == 0:
            out.update({(pid, a): 0 for a in g["addr"]})
            continue
        score = ((r - r.mean()) / r.std(ddof=0) + (d - d.mean()) / d.std(ddof=0)).to_numpy()
        hi, lo = score.max(), score.min()
        lab, c, sse = _lloyd(score, [int(hi), int(lo)])
        if len(score) > 2:
            lab3, c3, sse3 = _lloyd(score, [int(hi), int((hi + lo) / 2), int(lo)])
            if sse3 <= sse:
                lab, c = lab3, c3
        top = int(np.argmax(c))
        out.update({(pid, a): int(l == top) for a, l in zip(g["addr"], lab)})
    return out


@pytest.fixture
def scans(spark):
    rng = np.random.default_rng(7)
    rows = []
    # p1: two devices seen almost daily, a handful of passers-by
    for day in range(1, 21):
        for addr, per_day in (("aa:01", 9), ("AA:02 ", 6)):
            rows += [("p1", f"2026-03-{day:02d}", addr)] * per_day
        for k in rng.choice(30, size=3, replace=False):
            rows += [("p1", f"2026-03-{day:02d}", f"BB:{k:02d}")] * int(rng.integers(1, 4))
    # p2: one address only (no spread, so nothing is own); p3: two equal devices
    rows += [("p2", "2026-03-01", "CC:01")] * 4
    rows += [("p3", "2026-03-01", "DD:01"), ("p3", "2026-03-01", "DD:02")]
    pdf = pd.DataFrame(rows, columns=["pid", "local_date", "bt_address"])
    pdf["local_segment"] = "daily#" + pdf["local_date"]
    pdf["local_segment_label"] = "daily"
    pdf["timestamp"] = np.arange(len(pdf))
    return pdf


def test_ownership_matches_plain_lloyd(spark, scans):
    got = bluetooth_ownership(spark.createDataFrame(scans)).toPandas()
    p = scans.assign(addr=scans["bt_address"].str.strip().str.upper())
    freq = p.groupby(["pid", "addr"]).agg(scans=("addr", "size"), days=("local_date", "nunique")).reset_index()
    want = _expected_own(freq)
    assert {(r.pid, r.bt_address): r.own_device for r in got.itertuples()} == want
    assert want[("p1", "AA:01")] == 1 and want[("p2", "CC:01")] == 0


def test_device_features_match_pandas(spark, scans):
    df = spark.createDataFrame(scans)
    own = bluetooth_ownership(df)
    got = bluetooth_device_features(df, own).toPandas().set_index(["pid", "local_segment"])
    owner = {(r.pid, r.bt_address): r.own_device for r in own.toPandas().itertuples()}
    p = scans.assign(bt_address=scans["bt_address"].str.strip().str.upper())
    p["own"] = [owner[(a, b)] for a, b in zip(p["pid"], p["bt_address"])]
    for o, part in (("all", p), ("own", p[p["own"] == 1]), ("others", p[p["own"] == 0])):
        counts = part.groupby(["pid", "local_segment", "bt_address"]).size().rename("n").reset_index()
        for (pid, seg), g in counts.groupby(["pid", "local_segment"]):
            row = got.loc[(pid, seg)]
            assert row[f"countscans{o}"] == g["n"].sum()
            assert row[f"uniquedevices{o}"] == len(g)
            assert row[f"countscansmostfrequentdevicewithinsegments{o}"] == g["n"].max()
            tot = part[part["pid"] == pid].groupby("bt_address").size()
            most = tot[tot == tot.max()].index.min()
            want = g.loc[g["bt_address"] == most, "n"]
            assert row[f"countscansmostfrequentdeviceacrosssegments{o}"] == (want.iloc[0] if len(want) else 0)
