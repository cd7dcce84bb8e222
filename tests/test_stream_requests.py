import datetime as dt
import json
from collections import deque

import pyarrow as pa
import pyarrow.parquet as pq
from ledgerwatch.operators import workflows as W
from ledgerwatch.sources.tables import read_table
from ledgerwatch.streaming import workflows as SW
from tests.oracle import rows_of_spark
from tests.streamsplit import release, split_table

RULES = "role string, tool_name string, max_calls int, window_seconds int"


def stream_model(rows, rules, default=(10, 60)):
    """Plain model of the live rule: seq order per key, late rows judged at the key's clock."""
    state, out = {}, {}
    for seq, role, tool, t in sorted(rows, key=lambda r: r[0]):
        role = (role or "support_agent").strip().lower()
        adm, clock = state.get((role, tool), (deque(), None))
        if seq in out:
            continue
        limit, window = rules.get((role, tool), default)
        late = clock is not None and t < clock
        at = clock if late else t
        while adm and adm[0] <= at - window * 1_000_000:
            adm.popleft()
        if len(adm) < limit:
            adm.append(at)
            out[seq] = (True, None, late)
        else:
            out[seq] = (False, max(1, (window * 1_000_000 - (at - adm[0])) // 1_000_000), late)
        state[(role, tool)] = (adm, at)
    return out


def test_workflow_stream(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    runs = read_table(spark, folder, "workflow_runs")
    staged = split_table(f"{folder}/workflow_updates.parquet", str(tmp_path / "staged"), ["seq"], 4)
    live, out = str(tmp_path / "live"), str(tmp_path / "out")
    release(staged[:3], live)
    SW.run_workflow_stream(spark, live, runs, out, files_per_batch=1)
    release(staged[3:], live)
    SW.run_workflow_stream(spark, live, runs, out, files_per_batch=1)
    want = W.workflow_transition(runs, read_table(spark, folder, "workflow_updates")).select(
        "workflow_id", "status", "completed_at", "summary")
    assert sorted(rows_of_spark(SW.runs_now(spark, runs, out))) == sorted(rows_of_spark(want))
    rejects = SW.rejects_now(spark, out)
    want_rej = W.rejected_updates(runs, read_table(spark, folder, "workflow_updates"))
    assert rejects.count() == want_rej.count()


class _HeldState:
    """Stands in for Spark's per-key state between micro-batches in a unit test."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value
