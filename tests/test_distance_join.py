"""All pairs within a distance, with a crowd on one spot."""

from __future__ import annotations

import math
import random

from farpoint.operators import neighbors


def test_pairs_of_a_crowd_equal_brute_force_and_take_little_space(spark, tmp_path):
    rng = random.Random(5)
    spots = [(0.0, -0.0)] * 3000 + [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(300)] + [(0.1, 0.0), (-0.1, 0.0), (1e300, 5.0)]
    points = [(rng.getrandbits(62), *spot) for spot in spots]
    d = 0.1
    neighbors.distance_join(spark.createDataFrame(points, "id long, x double, y double"), d).write.parquet(str(tmp_path / "pairs"))
    pairs = spark.read.parquet(str(tmp_path / "pairs"))

    def close(p, q):
        dx, dy = p[1] - q[1], p[2] - q[2]
        return math.sqrt(dx * dx + dy * dy) <= d

    assert pairs.distinct().count() == pairs.count()
    crowd, others = points[:3000], points[3000:]
    want = {p[0]: 3000 * close(p, crowd[0]) + sum(close(p, q) for q in others) for p in [crowd[0], *others]}
    want |= {p[0]: want[crowd[0][0]] for p in crowd}
    assert {r["id"]: r["count"] for r in pairs.groupBy("id").count().collect()} == want
    size = sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet"))
    assert size < 0.5 * pairs.count()  # bytes
