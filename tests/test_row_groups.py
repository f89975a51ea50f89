"""How much of a table a writing task holds back."""

import pyarrow as pa
import pyarrow.parquet as pq

from plinth.sources import geoparquet as GP


def test_a_task_holds_back_few_rows_however_many_it_writes(scratch_dir):
    part = pa.table({"n": pa.array(range(1 << 20), pa.int64())})
    file = GP._File(scratch_dir, "a.parquet", part.schema, None)
    held = []
    for _ in range(10):
        file.add(part)
        held.append(file._bytes)
    file.close()
    assert max(held) < 40 << 20
    written = pq.read_table(f"{scratch_dir}/a.parquet")
    assert written.num_rows == file.rows == 10 << 20
