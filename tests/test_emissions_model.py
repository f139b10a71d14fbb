"""Window emissions with allowed lateness equal a plain sequential model."""

from hypothesis import given, settings
from hypothesis import strategies as st

from skein.plans.event_windows import window_emissions


def model(rows, size, delay, lateness):
    """rows: (seq, id, ts) in seq order.  Returns (id, start, trigger_seq, ct) emissions."""
    out, windows, top = [], {}, None
    for seq, key, ts in rows:
        wm = None if top is None else top - delay
        start = ts - ts % size
        if wm is None or wm < start + size + lateness:
            w = windows.setdefault((key, start), {"ct": 0, "fired": False})
            w["ct"] += 1
            if w["fired"]:
                out.append((key, start, seq, w["ct"]))
        top = ts if top is None else max(top, ts)
        after = top - delay
        for (k, s), w in windows.items():
            if not w["fired"] and w["ct"] > 0 and s + size <= after:
                w["fired"] = True
                out.append((k, s, seq, w["ct"]))
    out.extend((k, s, None, w["ct"]) for (k, s), w in windows.items() if not w["fired"])
    return sorted(out, key=lambda e: (e[0], e[1], -1 if e[2] is None else e[2]))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40)), min_size=1, max_size=40))
def test_emissions_match_model(spark, trace):
    rows = [(i + 1, key, ts) for i, (key, ts) in enumerate(trace)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long")
    got = sorted(((r.id, int(r.window_start.timestamp()), r.trigger_seq, r.ct)
                  for r in window_emissions(df, size=5, delay=2, lateness=2).collect()),
                 key=lambda e: (e[0], e[1], -1 if e[2] is None else e[2]))
    assert got == model(rows, 5, 2, 2)
