import tracemalloc

import pyarrow as pa

from daytide.llm.packing import Encoder, _chunks, read_ranks
from daytide.llm.text import words


def _peak_mb(steps) -> float:
    """The most memory that Python and numpy hold at a time while ``steps`` are taken."""
    tracemalloc.start()
    try:
        for _ in steps:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_batches_take_little_memory(prose):
    texts = pa.array([prose(2000, 1)] * 600)
    assert _peak_mb(words(texts)) < 32
    encoder, batch = Encoder(read_ranks()), pa.record_batch([texts], ["text"])
    assert _peak_mb(encoder.encode_all(rows.column("text")) for rows in _chunks(batch)) < 40
