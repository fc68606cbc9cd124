"""Events and incident versions against plain versions of the same rules. All reports are made up for the tests."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tests.fixtures import reports
from tests.oracle import data_dir
from wardwatch.operators.dedup import PREPARED_COLUMNS, dedup_incidents, prepare_reports
from wardwatch.operators import events
from wardwatch.operators.events import event_coverage
from wardwatch.operators.history import incident_history
from wardwatch.plans.jobs import load

DAY = timedelta(hours=24)


def phrases(title):
    words = re.findall(r"\w+", (title or "").lower())
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def plain_events(rows):
    """Compares all rows with each other; rows are (id, district, title, time, feed)."""
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    sets = [phrases(r[2]) for r in rows]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            alike = sets[i] and sets[j] and a[1] == b[1] and abs(a[3] - b[3]) <= DAY and 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])
            if (a[0] is not None and a[0] == b[0]) or alike:
                group[root(i)] = root(j)
    events = {}
    for i, row in enumerate(rows):
        events.setdefault(root(i), []).append(row)
    return sorted(
        ((min((r[0] for r in e if r[0] is not None), default=None), min(r[3] for r in e), max(r[3] for r in e), len(e), len({r[4] for r in e})) for e in events.values()),
        key=str,
    )


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_events_match_a_comparison_of_all_reports(spark, scratch, seed):
    rng = random.Random(seed)
    words = [f"từ{i}" for i in range(40)]
    titles = [[rng.choice(words) for _ in range(rng.randint(0, 9))] for _ in range(25)]
    rows = []
    for _ in range(250):
        title = list(rng.choice(titles))
        if title and rng.random() < 0.5:
            title[rng.randrange(len(title))] = rng.choice(words)
        text = rng.choice([" ", ", ", "-"]).join(w.upper() if rng.random() < 0.3 else w for w in title)
        when = datetime(2026, 4, 1) + timedelta(hours=rng.choice([0, 12, 24, 25, 48, 49, 200]), minutes=rng.choice([0, 1]))
        rows.append((rng.choice([None, None, f"i{rng.randrange(60)}"]), rng.choice(["Quận 1", "Quận 3"]), text, when, rng.choice("abc")))
    frame = spark.createDataFrame(
        [(i, t, None, None, None, None, d, None, f, w) for i, d, t, w, f in rows],
        "id string, title string, summary string, timestamp string, source string, label string, district string, city string, feed_folder string, landed_at timestamp_ntz",
    )
    assert found(event_coverage(frame, scratch)) == plain_events(rows)


def test_common_phrases_cost_no_comparisons(spark):
    rng = random.Random(3)
    opening = "xe tải va chạm tại quận một sáng nay"
    titles = [f"{opening} {' '.join(f'từ{rng.randrange(10**6)}' for _ in range(9))}" for _ in range(300)]
    titles.append(titles[0] + " thêm")
    rows = [("Quận 1", t, datetime(2026, 4, 1), datetime(2026, 4, 1), i) for i, t in enumerate(titles)]
    frame = spark.createDataFrame(rows, "district string, title string, start timestamp, end timestamp, node bigint")
    episodes = events.with_phrases(frame)
    assert [tuple(r) for r in events._candidates(episodes).collect()] == [(300, 0)]
    assert [tuple(r) for r in events._title_links(episodes).collect()] == [(300, 0)]


def test_every_stored_report_is_in_one_event(spark, scratch):
    raw = load(spark, data_dir("odd"), "incident_reports")
    events = event_coverage(raw, scratch).collect()
    assert sum(e.reports for e in events) == raw.count()
    assert all(1 <= e.feeds <= e.reports and e.first_time <= e.last_time for e in events)


def test_history_shows_silver_as_it_stood_at_any_moment(spark):
    raw = load(spark, data_dir("odd"), "incident_reports")
    history = incident_history(raw).cache()
    landings = sorted(r[0] for r in raw.select("landed_at").distinct().collect())
    for moment in (landings[0], landings[len(landings) // 2], landings[-1]):
        until = raw.where(raw.landed_at <= moment)
        last = until.groupBy(until.id.alias("_id")).agg({"landed_at": "max"}).toDF("_id", "_last")
        latest = until.join(last, until.id.eqNullSafe(last._id) & (until.landed_at == last._last), "left_semi")
        valid = history.where((history.valid_from <= moment) & (history.valid_to.isNull() | (history.valid_to > moment)))
        assert found(valid.select(*PREPARED_COLUMNS)) == found(dedup_incidents(prepare_reports(latest)))


def test_versions_have_no_gaps_and_unchanged_ones_are_dropped(spark):
    row = ("h1", "5/4/2026 8:00", "feed_a", "Fire", "X", "Y", "0.5", None, None)
    changed = ("h1", "5/4/2026 8:00", "feed_a", "Crime", "X", "Y", "0.5", None, None)
    landed = [datetime(2026, 4, day) for day in (7, 8, 9, 10)]
    frames = [reports(spark, [r, r], t) for r, t in zip((row, row, changed, row), landed)]
    raw = frames[0].unionAll(frames[1]).unionAll(frames[2]).unionAll(frames[3])
    versions = sorted((v.valid_from, v.valid_to, v.label) for v in incident_history(raw).collect())
    assert versions == [(landed[0], landed[2], "Fire"), (landed[2], landed[3], "Crime"), (landed[3], None, "Fire")]
