import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from roomcast.operators.profiles import group_by_profile, weekly_profiles
from roomcast.plans import reports

SCHEMA = "device string, weekday int, hour_of_day int, rate double"


def planted(spark, kinds, devices):
    """Devices whose rooms are busy in one of ``kinds`` blocks of the week, with some noise."""
    rng = random.Random(1)
    rows = [(f"d{i}", h // 24, h % 24, (0.8 if h * kinds // 168 == i % kinds else 0.1) + rng.random() / 10)
            for i in range(devices) for h in range(168) if rng.random() < 0.95]
    return spark.createDataFrame(rows, SCHEMA)


def test_planted_patterns_are_found(spark):
    hours = planted(spark, 5, 60)
    profiles = {r["device"]: np.array(r["profile"]) for r in weekly_profiles(hours).collect()}
    got = {r["device"]: r for r in group_by_profile(hours).collect()}
    kinds = {(int(d[1:]) % 5, r["group_id"]) for d, r in got.items()}
    assert len(got) == 60 and len(kinds) == 5 and {r["group_size"] for r in got.values()} == {12}
    for device, r in got.items():
        mean = np.mean([profiles[d] for d, o in got.items() if o["group_id"] == r["group_id"]], axis=0)
        assert math.isclose(r["distance"], np.linalg.norm(profiles[device] - mean), abs_tol=1e-9)


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_few_different_profiles_make_few_groups(spark, kinds):
    hours = spark.createDataFrame([(f"d{i}", i % kinds, 5, 1.0) for i in range(10 * kinds)], SCHEMA)
    rows = group_by_profile(hours).collect()
    assert len(rows) == 10 * kinds and {r["group_id"] for r in rows} == set(range(kinds))
    assert all(r["distance"] == 0 and r["group_size"] == 10 for r in rows)


def test_groups_of_the_log_explain_most_differences(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    profiles = {r["device"]: np.array(r["profile"])
                for r in weekly_profiles(reports.weekday_hour_occupancy(spark, base)).collect()}
    rows = reports.device_groups(spark, base).collect()
    sizes = Counter(r["group_id"] for r in rows)
    assert set(sizes) == set(range(5)) and all(r["group_size"] == sizes[r["group_id"]] for r in rows)
    means = {g: np.mean([profiles[r["device"]] for r in rows if r["group_id"] == g], axis=0) for g in sizes}
    strays = sum(min(np.linalg.norm(profiles[r["device"]] - m) for m in means.values()) < r["distance"] - 1e-9
                 for r in rows)
    everywhere = np.mean(list(profiles.values()), axis=0)
    spread = sum(np.linalg.norm(p - everywhere) ** 2 for p in profiles.values())
    assert len(rows) == len(profiles) and strays <= max(1, len(rows) // 100)
    assert sum(r["distance"] ** 2 for r in rows) <= 0.7 * spread
