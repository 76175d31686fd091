"""Fleet sizes and silence alerts against plain loops over the same rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from waypoint.jobs.events import event_sequence
from waypoint.jobs.fleets import fleet_peaks
from waypoint.streaming.silence import raise_silence_alerts, standing_alerts, stream_silence_alerts

DAY = timedelta(days=1)
INSTANT = timedelta(microseconds=1)
START = datetime(2024, 5, 1)


def slow_peaks(vehicles):
    fleets, found = defaultdict(list), set()
    for organization, begin, end in vehicles:
        if begin and end and begin <= end:
            fleets[organization].append((begin, end))
    for organization, spans in fleets.items():
        for day in {datetime(at.year, at.month, at.day) for span in spans for at in span}:
            here = [s for s in spans if s[0] < day + DAY and s[1] >= day]
            instants = sorted({max(day, begin) for begin, _ in here} | {day})
            size = {at: sum(b <= at <= e for b, e in here) for at in instants}
            peak = max(size.values())
            found.add((organization, day.date(), len(here), peak, min(at for at in instants if size[at] == peak),
                       sum(e >= day + DAY for _, e in here)))
    return found


def test_fleet_peaks_equal_counting_every_instant(spark):
    rng = random.Random(3)
    moments = [START + timedelta(hours=6 * i) for i in range(24)] + [START + i * DAY - INSTANT for i in range(1, 6)]
    rows = [(rng.choice(["a", "b", None]), *rng.choices([*moments, None], k=2)) for _ in range(150)]
    rows += [("one", START, START), ("last instant", START, START + DAY - INSTANT), ("last instant", START + DAY, START + DAY)]
    vehicles = spark.createDataFrame(rows, "organization_id string, registered_at timestamp_ntz, deregistered_at timestamp_ntz")
    found = [tuple(row) for row in fleet_peaks(vehicles).collect()]
    assert len(found) == len(set(found)) and set(found) == slow_peaks(rows)
    assert fleet_peaks(vehicles.where("false")).count() == 0


def slow_silences(events):
    """`events`: (vehicle, kind, time) in each vehicle's order."""
    events = [e for e in events if e[1] in ("register", "update", "deregister")]
    clock, found, own = max(e[2] for e in events), set(), defaultdict(list)
    for vehicle, kind, at in events:
        own[vehicle].append((kind, at))
    for vehicle, rows in own.items():
        registered = False
        for (kind, at), (_, later) in zip(rows, [*rows[1:], (None, None)]):
            registered = kind == "register" or registered and kind == "update"
            if registered and (later or clock) > at + DAY:
                found.add((vehicle, at, at + DAY, later))
    return found


def test_silence_alerts_of_the_feed(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = sorted(event_sequence(spark, folder).collect(), key=lambda r: (r.vehicle_id, r["rank"]))
        found = [tuple(row) for row in stream_silence_alerts(spark, folder).collect()]
        assert len(found) == len(set(found)) and set(found) == slow_silences([(r.vehicle_id, r.event, r.event_at) for r in rows])


def test_late_events_correct_alerts_across_restarts(spark, tmp_path):
    schema = "vehicle_id string, event string, event_at timestamp_ntz, source_file string, _part_file string, _row_index long"
    # Hours after the start; each batch is taken in by a stream that was started anew.
    batches = [[("a", "register", 0), ("b", "register", 0), ("c", "register", 1), ("b", "update", 24)],
               [("c", "update", 30), ("d", "update", 31)],
               [("a", "update", 20), ("b", "deregister", 40), ("d", "register", 90)],
               [("a", "update", 44), ("a", "update", 68), ("a", "other", 70)]]
    seen, logged = [], []
    for number, batch in enumerate(batches):
        rows = [(v, kind, START + timedelta(hours=h), "f.json", f"{number}", i) for i, (v, kind, h) in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        for _ in range(2):
            raise_silence_alerts(spark.readStream.schema(schema).parquet(str(tmp_path / "in")), str(tmp_path / "out"))
        seen = sorted(seen + rows, key=lambda r: r[2])
        log = spark.read.parquet(str(tmp_path / "out" / "alerts"))
        assert {tuple(r) for r in standing_alerts(log).collect()} == slow_silences([r[:3] for r in seen])
        logged.append({(r.vehicle_id, r.change) for r in log.where(log.batch_id == number).collect()})
    assert logged[1] == {("a", "raised"), ("c", "raised")}
    assert ("a", "withdrawn") in logged[2]
