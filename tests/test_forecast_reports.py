"""Reports on forecasts and on decisions with missing values, against plain loops over made-up rows."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from furrow.operators import decisions as D
from furrow.operators import forecasts as FC
from furrow.operators import model as M

T0 = datetime(2026, 6, 22, 6)


@pytest.mark.parametrize("seed", [1, 2])
def test_forecast_change_by_lead(spark, seed):
    rng, replies, values = random.Random(seed), [], []
    for i in range(120):
        zone, fetched = rng.choice("aab"), T0 + timedelta(minutes=20 * rng.randrange(30))
        hour = fetched.replace(minute=0)
        rain = [rng.choice([0, 59, 60, 100, None]) for _ in range(6)]
        times = [(hour + timedelta(hours=n)).strftime("%Y-%m-%dT%H:%M") for n in range(6)]
        times = rng.choice([times, times, times[:3], [*times[:2], "soon", None, 5, "2026-06-22"], "none"])
        replies.append((i, zone, fetched, 200, json.dumps({"hourly": {"time": times, "temperature_2m": [1.0], "precipitation_probability": rain}})))
        usable = {"none": 0}.get(times, 6) if isinstance(times, str) else 2 if "soon" in times else len(times)
        values += [(zone, hour + timedelta(hours=n), n, fetched, i, rain[n] or 0) for n in range(usable)]
    replies += [(900, "a", T0, 500, None), (901, "a", T0, 200, "{"), (902, "a", T0, 200, '{"hourly": {}}')]
    final, changes = {}, defaultdict(list)
    for zone, hour, lead, fetched, i, rain in values:
        if lead == 0:
            final[zone, hour] = max(final.get((zone, hour), (fetched, i, rain)), (fetched, i, rain))
    for zone, hour, lead, _, _, rain in values:
        if lead and (zone, hour) in final:
            changes[lead].append((rain, final[zone, hour][2]))
    want = {lead: (len(p), pytest.approx(fmean(b - a for a, b in p)), pytest.approx(fmean(abs(b - a) for a, b in p)),
                   sum(a < 60 <= b for a, b in p), sum(b < 60 <= a for a, b in p)) for lead, p in changes.items()}
    table = spark.createDataFrame(replies, "response_id long, zone_id string, fetched_at timestamp, status int, body string")
    found = FC.forecast_change_by_lead(FC.rain_by_lead(FC.decode_forecasts(table, with_times=True))).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want


def test_forecast_error(spark):
    late = datetime(2026, 6, 22, 23, 30)  # predicts the next day
    rows = [("a", T0, 30.0, 34.0, 31.0), ("a", T0, 30.0, 30.0, 31.0), ("a", late, 1.1, 1.4, 1.2), ("b", T0, 5.0, 5.0, 5.0)]
    table = spark.createDataFrame(rows, "zone_id string, tick timestamp, current_avg double, actual_avg double, predicted_avg double")
    found = {(r.zone_id, r.day.day): [round(v, 9) for v in r[2:]] for r in M.forecast_error(table).collect()}
    assert found == {("a", 22): [2, -1.0, 2.0, round(5 ** 0.5, 9), 2.0, round(8 ** 0.5, 9)], ("a", 23): [1, -0.2, 0.2, 0.2, 0.3, 0.3],
                     ("b", 22): [1, 0.0, 0.0, 0.0, 0.0, 0.0]}


@pytest.mark.parametrize("seed", [1, 2])
def test_missing_value_decisions(spark, seed):
    rng = random.Random(seed)
    readings = [(rng.choice("ab"), T0 + timedelta(seconds=15 * rng.randrange(240)), rng.choice([None, 0.0, 40.0, 60.0, 70.0]),
                 rng.choice([None, *[20.0] * 9])) for _ in range(80)]
    forecasts = [("a", T0 + timedelta(minutes=m), i, rng.choice([0, 59, 60])) for i, m in enumerate([5, 20, 20, 40])]

    def decide(mean, rain):
        return None if mean is None else "SKIP_IRRIGATION" if mean >= 35 or rain >= 60 else "START_IRRIGATION"

    want = {}
    for zone in "ab":
        for minute in range(70):
            tick = T0 + timedelta(minutes=minute)
            inside = [r for r in readings if r[0] == zone and tick - timedelta(seconds=300) <= r[1] <= tick]
            whole = [r[2] for r in inside if r[2] is not None and r[3] is not None]
            if len(whole) < len(inside):
                rain = max([(t, i, p) for z, t, i, p in forecasts if z == zone and t <= tick], default=(0, 0, 0))[2]
                mean, strict = fmean(r[2] or 0 for r in inside), fmean(whole) if whole else None
                want[zone, tick] = (len(inside), len(inside) - len(whole), pytest.approx(mean), decide(mean, rain),
                                    strict if strict is None else pytest.approx(strict), decide(strict, rain))
    found = D.missing_value_decisions(
        spark.createDataFrame(readings, "zone_id string, received_at timestamp, soil_moisture_percent double, soil_temperature_celsius double"),
        spark.createDataFrame(forecasts, "zone_id string, occurred_at timestamp, response_id long, rain_probability_percent int")).collect()
    assert len(found) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in found} == want
