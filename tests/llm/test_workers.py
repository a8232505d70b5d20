import mmap
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa

from tabsheaf.llm.workers import tidy


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def bytes_handed_back():
    """Return the drop in RSS, in bytes, after a task allocates 128 MiB and frees nearly all of it.

    The task retains a few scattered blocks to simulate heap fragmentation caused by a cache.
    """
    retained_blocks = []

    @tidy
    def allocate_memory(batches):
        blocks = [b"x" * (1 << 16) for _ in range(2048)]
        retained_blocks.extend(blocks[63::64])
        yield pa.record_batch({"resident": [get_rss_bytes()]})

    [peak_rss_batch] = allocate_memory(iter([pa.record_batch({"id": [1]})]))
    return peak_rss_batch["resident"][0].as_py() - get_rss_bytes()


def test_completed_task_releases_freed_memory_to_os():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(bytes_handed_back).result() > 100 << 20


def test_splits_output_into_small_batches_preserving_rows_and_order():
    values = [*(bytes([i]) * 50_000 for i in range(200)), None, bytes(3 << 20), b""]
    batch = pa.record_batch({"id": range(len(values)), "value": values})
    output_batches = list(
        tidy(lambda batches: batches)(iter([batch, batch.slice(0, 0)]))
    )
    assert pa.Table.from_batches(output_batches).equals(pa.table(batch))
    assert all(
        output_batch.nbytes <= 1 << 20 or len(output_batch) == 1
        for output_batch in output_batches
    )
