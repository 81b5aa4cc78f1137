"""The identity fold against a plain replay of all names day by day."""

import datetime as dt
import hashlib
import random

import pyarrow as pa
import pytest
from lifeline.operators.name_states import name_intervals

D0 = dt.date(2026, 1, 1)
SNAPSHOTS = ("profile struct<name:string,world:string,former_names:array<string>>, information struct<timestamp:string>, "
             "source_file_date date, source_file_modified_at timestamp, raw_file_id string")


def day(n):
    return D0 + dt.timedelta(n)


def snapshot(n, name, world="W1", former=None, minute=0, file="f"):
    at = dt.datetime.combine(day(n), dt.time(12, minute))
    profile = None if name is None else (name, world, former)
    return profile, (at.strftime("%Y-%m-%dT%H:%M:%SZ"),), day(n), at, f"{file}{n}"


def new_id(name, n):
    return hashlib.sha1(f"{name}|{day(n).isoformat()}".encode()).hexdigest()


def plain_fold(rows):
    """All names together, one day after the other, straight from the rules."""
    by_day = {}
    for profile, (at,), date, _, _ in rows:
        held = by_day.setdefault((date - D0).days, {})
        if profile and profile[0].strip() and at >= held.get(profile[0], ("",))[0]:
            name, world, former = profile
            held[name] = (at, name, world, {name, *(f for f in former or [] if f)})
    entities, result, previous = [], {}, None
    for n in sorted(by_day):
        todo = sorted(sorted(by_day[n].values(), key=lambda r: r[1]), key=lambda r: r[0], reverse=True)
        live = [e for e in entities if previous is not None and previous - e["rows"][-1][0] <= 7]
        locked = lambda e: set().union(*(r[3] for r in e["rows"] if r[0] > e["rows"][-1][0] - 7))
        for rule in (lambda e, r: e["rows"][-1][1] == r[1], lambda e, r: e["rows"][-1][1] in r[3],
                     lambda e, r: locked(e) & r[3]):
            for row in list(todo):
                fits = [e for e in live if rule(e, row)]
                if fits:
                    best = min(fits, key=lambda e: (-e["rows"][-1][0], e["id"]))
                    live.remove(best)
                    todo.remove(row)
                    best["next"] = row
        entities += [{"id": new_id(r[1], n), "first": n, "rows": [], "next": r} for r in todo]
        for e in entities:
            if "next" in e:
                _, name, world, names = e.pop("next")
                e["rows"].append((n, name, world, names))
                result[name, n] = e
        again = True
        while again:
            again = False
            for a in entities:
                for b in entities:
                    (last_a, name_a, world_a, _), (last_b, name_b, world_b, _) = a["rows"][-1], b["rows"][-1]
                    if a is not b and None not in (world_a, world_b) and abs(last_a - last_b) <= 180 \
                            and (name_a.lower(), world_a.strip().lower()) == (name_b.lower(), world_b.strip().lower()) \
                            and (a["first"], a["id"]) < (b["first"], b["id"]):
                        a["rows"] = sorted(a["rows"] + b["rows"], key=lambda r: r[0])
                        entities.remove(b)
                        result = {k: a if e is b else e for k, e in result.items()}
                        again = True
                        break
                if again:
                    break
        previous = n
    return {key: e["id"] for key, e in result.items()}


def made_up_days(seed):
    """Invented snapshots of few names that are swapped, dropped, taken again
    and listed as former names, with days missing."""
    pick = random.Random(seed)
    names, rows = [f"N{i}" for i in range(9)], []
    n = 0
    for _ in range(25):
        n += pick.choice([1, 1, 1, 1, 2, 6, 9, 100])
        for name in pick.sample(names, pick.randrange(1, 8)):
            former = pick.choice([None, [], [pick.choice(names)], [name, pick.choice(names), None]])
            rows.append(snapshot(n, name, pick.choice(["W1", " w1", "W2", None]), former, pick.randrange(50)))
    return rows


def steady_days(seed):
    """Invented snapshots of few names that mostly stay as they are, with days missing."""
    pick = random.Random(seed)
    names, rows, held, n = ["A", "B", "C", "D", "E"], [], {}, 0
    for _ in range(60):
        n += pick.choice([1] * 12 + [3, 7, 8, 190])
        for name in names:
            if name not in held or pick.random() < 0.05:
                held[name] = pick.choice(["W1", " w1", "W2", None]), pick.choice([None, [], [pick.choice(names)]]), pick.random() < 0.7
            world, former, is_there = held[name]
            if is_there and pick.random() < 0.9:
                rows.append(snapshot(n, name, world, former, pick.randrange(50)))
    return rows


def test_name_intervals_and_locks(spark):
    # Made-up: "a" is Old, then New with Old as a former name until day 3, and then lists
    # it no more.  It never was Older.  "b" takes the name Old on day 9.  "c" is gone after day 0.
    rows = [("a", 0, "Old", ["Old"]), ("a", 1, "New", ["New", "Old", "Older"]), ("a", 3, "New", ["New", "Old", "Older"]),
            ("a", 5, "New", ["New", "Older"]), ("a", 12, "New", ["New", "Older"]), ("a", 14, "Old", ["Old", "Older"]),
            ("b", 9, "Old", ["Old"]), ("c", 0, "Gone", ["Gone", "Older"]), ("d", 180, "Late", ["Late"])]
    seen = spark.createDataFrame([(i, day(n), name, "W1", names) for i, n, name, names in rows],
                                 "character_id string, day date, name string, world string, locked_names array<string>")
    number = lambda d: d and (d - D0).days
    got = {(r.character_id, r.name, r.name_type, number(r.valid_from), number(r.valid_to), r.closed_by, number(r.closed_on))
           for r in name_intervals(seen).collect()}
    assert got == {
        ("a", "Old", "observed_current", 0, 0, None, None), ("a", "Old", "observed_historical", 1, 3, "reappeared", 9),
        ("a", "Old", "observed_current", 14, 14, None, None), ("a", "New", "observed_current", 1, 12, None, None),
        ("a", "New", "observed_current", 1, 12, None, None), ("a", "Older", "inferred_historical", 1, 14, None, None),
        ("b", "Old", "observed_current", 9, 9, None, None), ("c", "Gone", "observed_current", 0, 0, "expired", 180),
        ("c", "Older", "inferred_historical", 0, 0, "expired", 180), ("d", "Late", "observed_current", 180, 180, None, None)}


def test_a_name_no_longer_listed_is_released(spark):
    rows = [("a", 0, ["New", "Old"]), ("a", 7, ["New"]), ("a", 8, ["New"]), ("b", 0, ["Kept", "Back"]), ("b", 4, ["Kept"]),
            ("b", 8, ["Kept", "Back"])]
    seen = spark.createDataFrame([(i, day(n), names[0], None, names) for i, n, names in rows],
                                 "character_id string, day date, name string, world string, locked_names array<string>")
    closed = name_intervals(seen).where("closed_by IS NOT NULL").collect()
    assert [(r.name, r.closed_by, r.closed_on) for r in closed] == [("Old", "released", day(8))]
