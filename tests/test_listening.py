"""Songs heard together and repaired matches on made-up rows."""

from __future__ import annotations

import collections
import itertools
import random

from cadence.plans import listening


def test_long_sessions_are_paired_in_blocks(spark):
    draw = random.Random(3)
    rows = [(1, f"S{i:03d}") for i in range(120)] + [(s, f"S{draw.randint(0, 150):03d}") for s in range(2, 40) for _ in range(20)] + [(None, "S1"), (2, None)]
    shared = collections.Counter()
    for _, own in itertools.groupby(sorted({r for r in rows if None not in r}), key=lambda r: r[0]):
        shared.update(itertools.permutations([song for _, song in own], 2))
    best = collections.defaultdict(list)
    for (a, b), n in shared.items():
        best[a].append((-n, b))
    expected = {(a, rank, b, -n) for a, own in best.items() for rank, (n, b) in enumerate(sorted(own)[:10], 1)}
    plays = spark.createDataFrame(rows, "session_id int, song_id string")
    assert {tuple(r) for r in listening.related_songs(plays, block=7).collect()} == expected


def test_matches_are_repaired_by_plain_names_and_near_durations(spark):
    songs = [("S1", "A1", "Café", "Bänd", 200.0), ("S2", "A1", "Café", "Bänd", 201.0), ("S0", "A1", "Café", "Bänd", 199.0), ("S9", "A9", "Other", "Bänd", 200.0)]
    catalog = spark.createDataFrame(songs, "song_id string, artist_id string, title string, artist_name string, duration double")
    heard = [
        ("Café", "Bänd", 200.0, "S1", "exact"), (" CAFÉ\t", "bänd", 200.3, "S1", "repaired"), ("café", "bänd", 200.5, "S1", "repaired"),
        ("café", "bänd", 198.0, "S0", "repaired"), ("café", "bänd", 202.000004, "S2", "repaired"), ("café", "bänd", 202.1, None, "none"),
        ("cafe", "bänd", 200.0, None, "none"), (None, "bänd", 200.0, None, "none"), ("café", "bänd", None, None, "none"),
    ]
    plays = spark.createDataFrame([(i, 1, 1, *h[:3]) for i, h in enumerate(heard)], "ts long, user_id int, session_id int, song string, artist string, length double")
    found = sorted(listening.repair_matches(plays, catalog).collect(), key=lambda r: r.start_time)
    assert [(r.song_id, r.match) for r in found] == [h[3:] for h in heard]
