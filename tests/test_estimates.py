"""Nearest places and forecasts against brute force. All places and readings are made up."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.operators.nearest import nearest_places, on_sphere
from stratus.plans import estimates
from tests.builders import series_rows, write_tables


def great_circle(a, b):
    (la, lo), (lb, ln) = (map(math.radians, p) for p in (a, b))
    return math.asin(min(1, math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - ln) / 2) ** 2)))


@pytest.mark.parametrize("n", [1, 4, 150])
def test_nearest_places_equal_brute_force(spark, n):
    rng = random.Random(n)
    spots = [(89.9, 0.0), (89.8, 180.0), (-89.9, 10.0), (0.0, 179.9), (0.1, -179.9), (50.0, 8.0)]
    places = {f"c{i:03d}": spots[i] if i < len(spots) else (rng.gauss(48, 3), rng.gauss(9, 3)) if i % 2 else
              (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n)}
    places |= {f"twin{i}": (50.0, 8.0) for i in range(9)} if n > 4 else {}
    points = on_sphere(spark.createDataFrame([(c, *p) for c, p in places.items()], "city string, lat double, lon double"), "city", "lat", "lon")
    got = {}
    for r in nearest_places(points, points.where(F.col("city") != "c001"), 5).orderBy("city", "rank").collect():
        got.setdefault(r["city"], []).append(r["neighbour"])
    expected = {c: sorted((x for x in places if x not in (c, "c001")), key=lambda x: (great_circle(places[c], places[x]), x))[:5] for c in places}
    assert got == {c: near for c, near in expected.items() if near}


def test_forecasts_look_back_only(spark, scratch):
    rng = random.Random(1)
    start, level, lines = dt.datetime(2016, 3, 1), 280.0, ["datetime,A,B"]
    for day in range(60):
        level += rng.gauss(0, 2) - 0.2 * (level - 280)
        for hour in (0, 12):
            b = "" if day == 55 else f"{level + 5:.2f}"
            lines.append(f"{start + dt.timedelta(days=day, hours=hour)},{level:.2f},{b}")
    run = lambda some, name: {(r["city"], r["date"]): r for r in estimates.forecast_next_day_temperature(
        spark, write_tables(spark, f"{scratch}/{name}", series=series_rows({"r/temperature.csv": some})), model_path=f"{scratch}/{name}-model").collect()}
    got = run(lines, "all")
    days = {d for _, d in got}
    assert len(days) == 12 and len(got) == 22  # B has no mean on one day, and none before the next
    error = lambda c: sum(abs(r[c] - r["actual"]) for r in got.values())
    assert error("predicted") <= 1.1 * error("previous")
    # Other readings on the last day change what it was, not what was forecast.
    changed = run(lines[:-2] + [f"{x.split(',')[0]},300,300" for x in lines[-2:]], "changed")
    last = ("A", max(days))
    assert changed[last]["actual"] == 300 and changed[last]["predicted"] == pytest.approx(got[last]["predicted"])
