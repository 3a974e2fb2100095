import datetime as dt
import random

from roomcast.operators.outages import sensor_outages
from roomcast.sources.tables import HEARTBEATS_SCHEMA, SENSORS_SCHEMA

START = dt.datetime(2016, 7, 4)
HOUR = dt.timedelta(hours=1)


def test_outages_match_a_walk_over_all_hours(spark):
    # Made-up sensors and messages: padded names, repeats, unknown levels and a sensor that never reports.
    rng = random.Random(9)
    beats = [(rng.choice(["a", " a", "b", "c\t", "", "other"]), START + rng.randrange(90) * HOUR + dt.timedelta(
        minutes=rng.choice([0, 30])), rng.choice([None, 80, 40, 55])) for _ in range(150)]
    fired = [(rng.choice("abc"), START + rng.randrange(100) * HOUR) for _ in range(30)]
    sensors = [("a", 1, "m", START - HOUR, None, None), ("b", 1, "m", START + 9.5 * HOUR, START + 70.25 * HOUR, None),
               ("c", 1, "m", START + 20 * HOUR, START + 50 * HOUR, None), ("never", None, "m", START, None, None),
               ("later", 1, "m", START + 500 * HOUR, None, None)]

    reports = {(d.strip(), t.replace(minute=0)) for d, t, _ in beats if d.strip()} | set(fired)
    first, last = min(t for _, t in reports), max(t for _, t in reports)
    wanted = []
    for device, _, _, since, until, _ in sensors:
        hours, t = [], first
        while t <= last:
            if t >= since and (until is None or t + HOUR <= until):
                hours.append(t)
            t += HOUR
        silent = [t for t in hours if (device, t) not in reports]
        for t in silent:
            if t - HOUR in silent:
                continue
            end = t
            while end in silent:
                end += HOUR
            levels = [(s, -level) for d, s, level in beats if d.strip() == device and s < t and level is not None]
            wanted.append((device, t, end, (end - t) // HOUR, -max(levels)[1] if levels else None))
    got = sensor_outages(spark.createDataFrame(beats * 2, HEARTBEATS_SCHEMA),
                         spark.createDataFrame(fired, "device string, hour timestamp_ntz"),
                         spark.createDataFrame(sensors, SENSORS_SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(wanted, key=repr)
