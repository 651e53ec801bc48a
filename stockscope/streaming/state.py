"""Keyed state of the session stream (``applyInPandasWithState``).

The state never times out: a conversation may be resumed after any pause, and
its earlier sessions must stay.  It holds one interval per session, not events.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

SESSION_GAP_US = 30 * 60_000_000
SESSIONS_SCHEMA = "conv_id long, start_us long, end_us long, n_events long, n_tool_calls long"
STATE_SCHEMA = "starts array<long>, ends array<long>, events array<long>, calls array<long>"


def activity_sessions(gap_us: int = SESSION_GAP_US):
    """All activity sessions of a conversation: a new one starts after more than ``gap_us`` idle.

    New events are intervals of no length.  Intervals no more than ``gap_us``
    apart are one session, whatever the order in which events arrive.
    """

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        spans = list(zip(*state.get)) if state.exists else []
        for pdf in batches:
            spans += [(t, t, 1, calls) for t, calls in zip(pdf["emitted_us"].tolist(), pdf["n_calls"].tolist())]
        sessions: list[tuple] = []
        for start, end, events, calls in sorted(spans):
            if sessions and start - sessions[-1][1] <= gap_us:
                first, last, n, k = sessions.pop()
                start, end, events, calls = first, max(last, end), n + events, k + calls
            sessions.append((start, end, events, calls))
        state.update(tuple(map(list, zip(*sessions))))
        yield pd.DataFrame([(key[0], *session) for session in sessions],
                           columns=["conv_id", "start_us", "end_us", "n_events", "n_tool_calls"])

    return fn
