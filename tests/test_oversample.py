import numpy as np
import pandas as pd

from sensekit.operators.oversample import nearest_neighbours, oversample_minority

FEATS = ["f0", "f1", "f2"]


def _points(n, seed):
    rng = np.random.default_rng(seed)
    pts = rng.normal(size=(n, 3))
    pts[: n // 4] = pts[0]  # repeated rows share a position
    pts[n // 4: n // 2, 0] = 0.0  # many rows on one projection band
    return pts


def test_neighbours_are_exact(spark):
    pts = _points(300, 1)
    pdf = pd.DataFrame(pts, columns=FEATS).assign(g="a", row_id=np.arange(300, dtype="int64"))
    got = nearest_neighbours(spark.createDataFrame(pdf), FEATS, ["g"], k=5, bucket_rows=16).toPandas()
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    for rid, g in got.groupby("row_id"):
        want = sorted(d[rid])[:5]
        have = sorted(d[rid][g["nn_id"].to_numpy()])
        assert np.allclose(have, want)


def test_smote_balances_and_interpolates(spark):
    pts = _points(40, 2)
    label = np.r_[np.zeros(28, int), np.ones(12, int)]
    pdf = pd.DataFrame(pts, columns=FEATS).assign(pid="p", local_segment=[f"d{i}" for i in range(40)], target=label)
    out = oversample_minority(spark.createDataFrame(pdf), FEATS, "target").toPandas()
    assert (out.groupby("target").size() == 28).all()
    made = out[out["synthetic"]]
    assert len(made) == 16 and (made["target"] == 1).all()
    orig = out[~out["synthetic"]].set_index("source_id")
    minority = orig[orig["target"] == 1][FEATS].to_numpy()
    for r in made.itertuples():
        a = orig.loc[r.source_id, FEATS].to_numpy(dtype=float)
        x = np.array([r.f0, r.f1, r.f2])
        # the new row lies between its seed and one of the seed's five nearest minority rows
        dists = np.sqrt(((minority - a) ** 2).sum(axis=1))
        near = minority[np.argsort(dists)[1:6]]
        assert any(np.allclose(np.cross(x - a, b - a), 0, atol=1e-9) and np.dot(x - a, b - x) >= -1e-9 for b in near)


def test_tiny_minority_is_copied(spark):
    pdf = pd.DataFrame(_points(12, 3), columns=FEATS).assign(
        pid="p", local_segment=[f"d{i}" for i in range(12)], target=[0] * 9 + [1] * 3
    )
    out = oversample_minority(spark.createDataFrame(pdf), FEATS, "target").toPandas()
    made = out[out["synthetic"]]
    assert len(made) == 6
    orig = out[~out["synthetic"]].set_index("source_id")
    assert np.allclose(made[FEATS].to_numpy(), orig.loc[made["source_id"], FEATS].to_numpy())
