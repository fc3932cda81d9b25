"""Properties on generated feeds (all values made up for the tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import body, fetch_row, make_fetch_log
from tickline.operators import feed

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def sessions(draw):
    """A consistent feed: sides, volumes and running side totals, oldest first."""
    n = draw(st.integers(min_value=2, max_value=260))
    sides = draw(st.lists(st.sampled_from(["BU", "SD", None]), min_size=n, max_size=n))
    vols = draw(st.lists(st.integers(min_value=1, max_value=50), min_size=n, max_size=n))
    ticks, ba, sa = [], 0, 0
    for i, (a, v) in enumerate(zip(sides, vols)):
        v *= 100
        ba += v if a == "BU" else 0
        sa += v if a == "SD" else 0
        ticks.append({"p": 20000.0 + 100 * (i % 5), "v": v, "cp": 0.0, "rcp": 0.0, "a": a, "ba": float(ba),
                      "sa": float(sa), "hl": False, "pcp": 0.0, "t": f"{9 + i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d}"})
    return list(reversed(ticks))  # newest first, as the feed sends them


def fetch_log_of(spark, newest_first):
    total = len(newest_first)
    rows = [fetch_row(1, "AAA", "probe", 0, 1, 200, body(total, newest_first[:100]))]
    for page in range(total // 100 + 1):
        rows.append(fetch_row(10 + page, "AAA", "page", page, 1, 200, body(total, newest_first[page * 100:(page + 1) * 100])))
    return make_fetch_log(spark, rows)


@SETTINGS
@given(sessions())
def test_paging_then_flattening_keeps_the_feed(spark, newest_first):
    ticks = feed.feed_ticks(fetch_log_of(spark, newest_first)).orderBy("feed_pos").collect()
    assert [r.feed_pos for r in ticks] == list(range(len(newest_first)))
    assert [(r.v, r.a, float(r.ba), float(r.sa)) for r in ticks] == [(t["v"], t["a"], t["ba"], t["sa"]) for t in newest_first]
