import numpy as np

from sensekit.functions.graph import connected_components
from sensekit.operators.places import METRES_PER_DEGREE, cluster_places, linked_cells, place_features


def _brute_dbscan(points, weights, eps, min_samples):
    n = len(points)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))
    near = d <= eps
    core = (near * weights[None, :]).sum(axis=1) >= min_samples
    comp = -np.ones(n, int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for m in np.where(near[j] & core & (comp < 0))[0]:
                    comp[m] = c
                    stack.append(m)
            c += 1
    for i in range(n):
        if not core[i]:
            cand = [(d[i, j], points[j, 0], points[j, 1], comp[j]) for j in range(n) if core[j] and near[i, j]]
            comp[i] = min(cand)[3] if cand else -1
    return comp


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    eps = 100.0 / METRES_PER_DEGREE
    # made-up stationary fixes: a dense place, a sparser one, a border point and scattered noise
    a = np.array([40.70, -74.00]) + rng.normal(scale=eps / 4, size=(25, 2))
    b = np.array([40.72, -74.02]) + rng.normal(scale=eps / 3, size=(8, 2))
    border = b[:1] + np.array([[eps * 0.9, 0.0]])
    noise = np.array([40.75, -74.05]) + rng.uniform(-0.02, 0.02, size=(6, 2))
    pts = np.round(np.vstack([a, b, border, noise]), 7)
    reps = rng.integers(1, 3, size=len(pts))  # repeated rows count by weight
    rows = [("p", float(x), float(y)) for (x, y), r in zip(pts, reps) for _ in range(r)]
    df = spark.createDataFrame(rows, "pid string, double_latitude double, double_longitude double")
    got = cluster_places(df).toPandas().drop_duplicates()
    label = {(r.double_latitude, r.double_longitude): r.cluster for r in got.itertuples()}
    comp = _brute_dbscan(pts, reps.astype(float), eps, 3)
    # same partition into clusters and noise
    for i in range(len(pts)):
        for j in range(len(pts)):
            same = comp[i] == comp[j] and comp[i] >= 0
            assert same == (label[tuple(pts[i])] == label[tuple(pts[j])] and label[tuple(pts[i])] > 0)
        assert (comp[i] < 0) == (label[tuple(pts[i])] == -1)
    # labels count down by rows
    sizes = {}
    for (x, y), r in zip(pts, reps):
        lab = label[(x, y)]
        if lab > 0:
            sizes[lab] = sizes.get(lab, 0) + int(r)
    ordered = [sizes[k] for k in sorted(sizes)]
    assert ordered == sorted(ordered, reverse=True)
    assert len(sizes) == len({c for c in comp if c >= 0})


def test_transitions_stay_within_the_day_and_top_places_are_the_participants(spark):
    # made-up fixes: day one ends at place 1; day two is spent at place 2 and once in noise; day three on the road
    fixes = [("d1", 1, 1, True), ("d1", 2, 1, True), ("d2", 86_400_001, 2, True), ("d2", 86_400_002, -1, True), ("d2", 86_400_003, 2, True), ("d3", 172_800_001, -1, False)]
    rows = spark.createDataFrame(fixes, "local_segment string, timestamp long, cluster int, stationary boolean").selectExpr(
        "*", "'p' pid", "'phone' device_id", "600 seconds_to_next", "40.7 + cluster / 100 double_latitude", "-74.0D double_longitude", "5000.0D distance_from_home")
    got = {r.local_segment: r for r in place_features(rows).collect()}
    assert [got[d].numberlocationtransitions for d in ("d1", "d2", "d3")] == [0, 2, 0]
    assert (got["d2"].timeattop1location, got["d2"].timeattop2location) == (0.0, 20.0)
    assert (got["d3"].numberofsignificantplaces, got["d3"].maxlengthstayatclusters) == (0, 0.0)


def test_linked_cells_equal_brute_force(spark):
    # made-up core points on a fine grid, so that many distances lie near the limit or on it
    rng = np.random.default_rng(6)
    eps, side = 10.0, 10.0 / np.sqrt(2)
    rows = sorted({(pid, float(x), float(y)) for pid in "pq" for x, y in rng.integers(-30, 30, size=(60, 2)) / 1.0})
    core = spark.createDataFrame(rows, "pid string, lat double, lon double").selectExpr("*", f"floor(lat / {side}) cx", f"floor(lon / {side}) cy")
    got = {tuple(sorted([tuple(r.a), tuple(r.b)])) for r in linked_cells(core, ["pid"], eps, side).collect()}
    cell = {r: (r[0], int(np.floor(r[1] / side)), int(np.floor(r[2] / side))) for r in rows}
    want = {
        tuple(sorted([cell[a], cell[b]]))
        for a in rows for b in rows
        if a[0] == b[0] and cell[a] != cell[b] and np.hypot(a[1] - b[1], a[2] - b[2]) <= eps
    }
    assert got == want


def test_dense_neighbouring_cells_are_not_compared_point_by_point(spark):
    # two places of 50,000 distinct fixes each, 0.9995 and then 1.0005 times the limit apart
    eps = 100.0 / METRES_PER_DEGREE
    spot = "id % 2 * {gap} + 40.7D + (id div 2 % 250) * {step} double_latitude, -74.0D + (id div 500) * {step} double_longitude"
    fixes = spark.range(100_000).selectExpr("'p' pid", *spot.format(gap=1.2485 * eps, step=eps / 1000).split(", "))
    assert cluster_places(fixes).select("cluster").distinct().count() == 1
    fixes = spark.range(100_000).selectExpr("'p' pid", *spot.format(gap=1.2495 * eps, step=eps / 1000).split(", "))
    assert cluster_places(fixes).groupBy("cluster").count().count() == 2


def test_components_of_a_chain_with_struct_nodes(spark):
    edges = spark.range(30).selectExpr("struct('p' k, id n) a", "struct('p' k, id + 1 n) b")
    edges = edges.unionByName(spark.range(1).selectExpr("struct('q' k, id n) a", "struct('q' k, id n) b"))
    got = {(r.node.k, r.node.n): (r.component.k, r.component.n) for r in connected_components(edges).collect()}
    assert got == {**{("p", i): ("p", 0) for i in range(31)}, ("q", 0): ("q", 0)}
