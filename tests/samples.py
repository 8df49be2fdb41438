"""Small test datasets. All users, events and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortvalue.settings import DEFAULT_SPEC
from cohortvalue.sources import schemas

NAN = float("nan")
START_DATE = date(2024, 1, 1)


def write_rows(path, rows, schema) -> str:
    """Write dicts to a single Parquet file, preserving the distinction between NaN and null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def make_event(
    user_id,
    signup_date,
    event_date,
    event_name="paywall",
    country="US",
    revenue=None,
    label=0.0,
    **overrides,
) -> dict:
    """Build a raw event received at noon on its event date. Both dates are MM-DD strings in 2024."""
    return {
        "user_id": user_id,
        "event_date": f"2024-{event_date}",
        "first_event_date": f"2024-{signup_date}",
        "event_name": event_name,
        "country": country,
        "operating_system": "iOS",
        "revenue": revenue,
        "first_year_revenue": label,
        "received_at": datetime.fromisoformat(f"2024-{event_date} 12:00"),
        "details": None,
    } | overrides


def generate_edge_case_events(seed: int) -> list[dict]:
    """Generate shuffled, dirty events in which one user has a third of the rows and one duplicated row is a fifth."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *dirty_values):
        return rng.choice(dirty_values) if rng.random() < 0.08 else value

    def format_dirty_date(day):
        return maybe_corrupt(
            str(day),
            None,
            "",
            "2024-02-30",
            "2024-1-5",
            f"{day} ",
            f"{day}\n",
            f"{day}T10:00",
            "2024",
        )

    rows = []
    for user_id in range(2**33, 2**33 + 150):
        signup_date = START_DATE + timedelta(rng.randrange(60))
        country = rng.choice(
            ["US"] * 8
            + ["DE", "DE", "NA", "us", "", "Other", "É", "É", f"rare {user_id}"]
        )
        label = rng.choice([0.0, 0.0, 0.0, 5.0, 5.0, rng.randrange(1, 2000) / 4])
        for _ in range(500 if user_id == 2**33 else rng.randrange(1, 9)):
            event_date = signup_date + timedelta(rng.randrange(-1, 17))
            delay = maybe_corrupt(
                timedelta(microseconds=rng.randrange(3)), timedelta(9), timedelta(-20)
            )
            rows.append(
                {
                    "user_id": user_id,
                    "event_date": format_dirty_date(event_date),
                    "first_event_date": format_dirty_date(
                        maybe_corrupt(
                            signup_date,
                            signup_date - timedelta(2),
                            signup_date + timedelta(3),
                        )
                    ),
                    "event_name": maybe_corrupt(
                        rng.choice(DEFAULT_SPEC.events),
                        None,
                        "",
                        "Paywall",
                        "subscribe ",
                    ),
                    "country": maybe_corrupt(country, None, "\U0001f30d", "Ａ"),
                    "operating_system": maybe_corrupt(
                        "iOS", None, "ios", "ÉOS", "iOS ", "x" * 3000
                    ),
                    "revenue": rng.choice([None, None, NAN, 0.0, -0.0, 2.5, -1.25]),
                    "first_year_revenue": maybe_corrupt(
                        label, None, NAN, -3.0, 0.001, 0.0005, label + 1
                    ),
                    "received_at": datetime(
                        event_date.year, event_date.month, event_date.day
                    )
                    + delay,
                    "details": maybe_corrupt(
                        None, "", "a|b", "long " * 50 + "1", "long " * 50 + "2"
                    ),
                }
            )
    rows += (
        rng.sample(rows, 60)
        + [make_event(2**33 + 1, "01-20", "01-22", "renewal", revenue=4.0)] * 300
    )
    rng.shuffle(rows)
    return rows


def generate_edge_case_users(rng: random.Random, num_users: int) -> list[dict]:
    """Generate feature rows spanning 90 days, with constant features, tied labels and a country only in late cohorts."""
    rows = []
    for user_index in range(num_users):
        signup_offset = {0: 0, 1: 90}.get(user_index, rng.randrange(91))
        features = {name: rng.randrange(2) for name in DEFAULT_SPEC.features}
        features |= {
            "refund": 0,
            "day_14": 1,
            "two_week_revenue": rng.choice([0.0, 0.0, -2.5, rng.random() * 30]),
        }
        rows.append(
            {
                "user_id": 2**34 - user_index,
                "first_event_date": START_DATE + timedelta(signup_offset),
                "country": (
                    "late"
                    if signup_offset > 80
                    else rng.choice(["US", "US", "us", "", "DE ", "NA"])
                ),
                "first_year_revenue": rng.choice(
                    [0.0, 0.0, 0.0, 9.75, rng.randrange(1, 4000) / 4]
                ),
            }
            | features
        )
    return rows


def write_edge_case_tables(folder: Path) -> None:
    """Write a full set of input tables with edge-case rows to ``folder``."""
    rng = random.Random(5)
    ready_users = [
        row
        | {
            rng.choice(["country", "first_event_date", "day_3"]): None,
            "two_week_revenue": rng.choice([NAN, 1.5]),
        }
        for row in generate_edge_case_users(rng, 40)
    ]
    label_reports = [
        {
            "user_id": 2**33 + rng.randrange(170),
            "first_year_revenue": rng.choice(
                [None, NAN, 0.0, 0.0, -1.0, 0.001, 3.0, 8.5]
            ),
            "settled_at": datetime(2025, 3, 9, 2, 30) + timedelta(rng.randrange(4)),
        }
        for _ in range(400)
    ]
    scores = [
        {
            "user_id": rng.getrandbits(40),
            "country": rng.choice(
                ["US"] * 6 + ["DE", "", None, f"rare {rng.randrange(20)}"]
            ),
            "first_event_date": rng.choice(
                [None, START_DATE + timedelta(rng.randrange(40))]
            ),
            "payer_score": rng.choice([0.0, 0.0, 0.001, 0.007, 0.5, 1.0, rng.random()]),
            "revenue_score": rng.choice([-4.0, 0.0, 20.0, 20.0, rng.random() * 90]),
            "log_revenue_score": rng.uniform(-1, 4),
            "first_year_revenue": rng.choice(
                [None, NAN, 0.0, 0.0, 0.0, 0.0, -1.0, 7.0, rng.random() * 30]
            ),
        }
        for _ in range(590)
    ]
    tables = {
        "app_events": (generate_edge_case_events(1), schemas.LABELLED_EVENTS_SCHEMA),
        "scoring_events": (
            generate_edge_case_events(2),
            schemas.UNLABELLED_EVENTS_SCHEMA,
        ),
        "settled_labels": (label_reports, schemas.LABEL_REPORTS_SCHEMA),
        "labelled_users": (
            generate_edge_case_users(rng, 230),
            schemas.build_user_schema(labelled=True),
        ),
        "ready_users": (
            ready_users + ready_users[:5],
            schemas.build_user_schema(labelled=False),
        ),
        "model_scores": (scores, schemas.STAGE_SCORES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_rows(folder / f"{name}.parquet", rows, schema)
