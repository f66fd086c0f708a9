"""Charts and simultaneous listeners on made-up plays."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from cadence.plans import audience

DAY = 86_400_000
PLAYS = "ts long, user_id int, session_id int, length double, song string, artist string"


def test_peaks_equal_counting_at_every_instant(spark):
    draw = random.Random(8)
    # Starts lie close to midnight and full hours; some plays last for hours, one for years.
    plays = [(draw.choice([DAY, 2 * DAY, 5 * DAY, 5 * DAY + 3_600_000]) + draw.randint(-3000, 3000), draw.randint(1, 9), draw.choice([0.5, 1.0015, 2.0, 9000.0])) for _ in range(60)]
    plays += [(3 * DAY, 10, 1e12), (DAY, 11, float("nan")), (DAY, 12, float("inf")), (DAY, 13, -1.0), (DAY, 14, None), (DAY, None, 5.0), (None, 1, 5.0)]
    running = [(t, t + int(n * 1000 + 0.5), u) for t, u, n in plays if None not in (t, u, n) and 0 < n < float("inf")]
    instants = defaultdict(set)
    for start, _, _ in running:
        instants[start // DAY] |= {start, start // DAY * DAY}
    expected = []
    for day, at in instants.items():
        most, first = max((len({u for a, b, u in running if a <= t < b}), -t) for t in at)
        expected.append((date(1970, 1, 1) + timedelta(day), most, -first))
    rows = spark.createDataFrame([(t, u, 1, n, None, None) for t, u, n in plays] * 2, PLAYS)
    found = audience.peak_listeners_by_day(rows).selectExpr("day", "peak_listeners", "unix_millis(peak_time)")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert audience.peak_listeners_by_day(rows.where("false")).collect() == []


def test_chart_places_and_weeks(spark):
    monday = int(datetime(2019, 1, 7, tzinfo=timezone.utc).timestamp() * 1000)
    # Plays of songs a, b and c in four weeks; c comes back after a gap.
    weeks = [{"a": 3, "b": 2, "c": 1}, {"a": 1, "b": 1}, {}, {"c": 2, "a": 1}]
    plays = [(monday + week * 7 * DAY + i, 1, 1, 9.0, song, "x") for week, counts in enumerate(weeks) for song, n in counts.items() for i in range(n)]
    plays += [plays[0], (monday, 1, 1, 8.0, "a", "x"), (monday, None, 1, 9.0, "a", "x"), (None, 1, 1, 9.0, "a", "x")]
    songs = spark.createDataFrame([(s.upper(), "X", s, "x", 9.0) for s in "abc"], "song_id string, artist_id string, title string, artist_name string, duration double")
    chart = audience.weekly_song_chart(spark.createDataFrame(plays, PLAYS), songs, songs.where("song_id <> 'B'"), places=2)
    found = sorted(((r.week - date(2019, 1, 7)).days // 7, *tuple(r)[1:]) for r in chart.collect())
    assert found == [
        (0, 1, "A", "a", "x", 3, None, 1), (0, 2, "B", None, None, 2, None, 1), (1, 1, "A", "a", "x", 1, 1, 2),
        (1, 2, "B", None, None, 1, 2, 2), (3, 1, "C", "c", "x", 2, None, 1), (3, 2, "A", "a", "x", 1, None, 3),
    ]
