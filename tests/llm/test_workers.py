"""What tasks leave in their Python process."""

from __future__ import annotations

import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from forumlens.llm.workers import frees_memory


def held_mb() -> int:
    return int(re.search(r"Anonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) // 1024


@pytest.mark.skipif(sys.platform != "linux", reason="reads the memory of the process from /proc")
def test_a_task_gives_back_what_it_freed():
    last = []

    def run(batches):
        for batch in batches:
            many = [bytes(3000) for _ in range(50_000)]
            last.append(bytes(3000))            # lies behind the others, which keeps their room from shrinking
            del many
            yield batch

    batch = pa.RecordBatch.from_arrays([pa.array([1, 2])], ["a"])
    before = held_mb()
    assert [b.num_rows for b in frees_memory(run)(iter([batch, batch]))] == [2, 2]
    assert held_mb() < before + 50
    list(run(iter([batch])))
    assert held_mb() > before + 100
