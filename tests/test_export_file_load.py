"""A small rental business: its export files loaded into a new warehouse, later files
into the same warehouse, and the metrics in between.

Customers and events are made up for the test; the expected figures were worked out
by hand."""

import csv
import datetime as dt
import json

import pytest
from subledger.operators import metrics, quality
from subledger.plans import warehouse

USERS = [
    ("kayak-1", 'Pål, "P"\nLake@boats.test', "2023-03-05", "medium", "Boat hire"),
    ("kayak-2", "KIOSK@boats.test", "2023-03-18", "small", "N/A"),
    ("tent-3", "tents@camp.test", "2023-04-02", "large", "Camping"),
    ("kayak-1", "again@boats.test", "2023-03-06", "large", "Boat hire"),  # a repeated id
    ("sled-4", "sleds@snow.test", "2023-06-11", "small", "Winter sports"),
]
EVENTS = [
    ("r1", "kayak-1", "pro", "signup", "2023-03-05"), ("r2", "kayak-2", "free", "signup", "2023-03-18"),
    ("r3", "tent-3", "enterprise", "signup", "2023-04-02"), ("r4", "kayak-2", "pro", "upgrade", "2023-05-20"),
    ("r5", "sled-4", "enterprise", "signup", "2023-06-11"), ("r6", "kayak-1", "pro", "cancel", "2023-06-30"),
    ("r7", "nobody", "pro", "signup", "2023-06-30"), ("r8", "tent-3", "gold", "upgrade", "2023-07-01"),
]
LATER_USERS = [
    ("ski-5", "ski@snow.test", "2023-08-01", "small", "Ski and snowboard hire, lessons, repairs and storage"),  # too long
    ("bike-6", "bikes@road.test", "2023-08-03", "small", "Bicycles"),
    ("kayak-2", "new@boats.test", "2023-08-04", "large", "Boat hire"),
]
LATER_EVENTS = [
    ("r9", "bike-6", "pro", "signup", "2023-08-03"), ("r4", "kayak-2", "pro", "upgrade", "2023-05-20"),
    ("r10", "ski-5", "pro", "signup", "2023-08-01"), ("r11", "tent-3", "enterprise", "cancel", "2023-08-09"),
]
AS_OF = dt.date(2023, 7, 31)


def _write(folder, name, users, events):
    for kind in ("users", "events", "usage"):
        (folder / kind).mkdir(exist_ok=True)
    with open(folder / "users" / f"{name}.csv", "w", newline="", encoding="utf-8") as fh:
        out = csv.writer(fh)
        out.writerow(["industry", "email", "user_id", "company_size", "signup_date"])
        out.writerows([industry, email, user, size, day] for user, email, day, size, industry in users)
    keys = ("subscription_id", "user_id", "plan_id", "event_type", "event_date")
    (folder / "events" / f"{name}.json").write_text(json.dumps([dict(zip(keys, e)) for e in events], indent=1), encoding="utf-8")
    usage = [{"event_id": name, "user_id": "kayak-1", "event_type": "login", "timestamp": "2023-04-01 10:00:00"}]
    (folder / "usage" / f"{name}.json").write_text(json.dumps(usage), encoding="utf-8")
    return [str(folder / kind) for kind in ("users", "events", "usage")]


def test_every_constraint_is_checked(spark):
    users = spark.createDataFrame(
        [(1, "a", "e", None, "s" * 21, None), (1, "a", "e" * 256, None, "s", None), (None, "u" * 51, None, None, None, "i" * 51)],
        "user_key long, user_id string, email string, signup_date date, company_size string, industry string")
    plans = spark.createDataFrame([(1, "p" * 21, "n" * 51), (1, "p" * 21, "n")], "plan_key long, plan_id string, plan_name string")
    facts = spark.createDataFrame(
        [(5, 1, 1, 20230101, "t" * 21), (6, 2, 1, 20230230, "t"), (6, 1, 3, 20270101, "t"), (None, None, None, None, None)],
        "sub_key long, user_key long, plan_key long, date_key int, event_type string")
    report = quality.constraint_violations(users, plans, facts, dt.date(2023, 1, 1), dt.date(2026, 12, 31))
    assert {r.constraint_name: r.violations for r in report.collect()} == {
        "pk_user_key": 3, "unique_user_id": 2, "len_user_id": 1, "len_email": 1, "len_company_size": 1, "len_industry": 1,
        "pk_plan_key": 2, "unique_plan_id": 2, "len_plan_id": 2, "len_plan_name": 1,
        "pk_sub_key": 3, "fk_user_key": 1, "fk_plan_key": 1, "fk_date_key": 2, "len_event_type": 1,
    }
    appended = quality.constraint_violations(users, plans, facts.where("sub_key = 5"), dt.date(2023, 1, 1), dt.date(2026, 12, 31), after=5)
    assert appended.where("constraint_name = 'pk_sub_key'").first().violations == 1  # the key was taken before
