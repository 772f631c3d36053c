import tracemalloc

import pyarrow as pa

from deedbook.llm.secret_scan import index
from deedbook.llm.secret_scan.trigrams import trigrams_of
from tests.llm.corpus import generate_text


def create_record_batch(texts: list[str]) -> pa.RecordBatch:
    return pa.record_batch({"text_key": list(range(len(texts))), "text": texts})


def test_multi_chunk_segment_has_complete_posting_lists():
    texts = [
        "",
        generate_text(0, 60_000),
        "ab",
        *(generate_text(n, 500) for n in range(200)),
        "日本語",
        "",
    ]
    expected = {}
    for text_index, text in enumerate(texts):
        for trigram in trigrams_of(text):
            expected.setdefault(trigram, []).append(text_index)
    _, trigrams, postings, _ = index._build_segment(create_record_batch(texts))
    assert list(zip(trigrams.tolist(), postings.to_pylist()))[1:] == sorted(
        expected.items()
    )


def test_segment_build_peak_memory_is_bounded_relative_to_input_size():
    batch = create_record_batch([generate_text(seed, 500) for seed in range(100)] * 12)
    tracemalloc.start()
    try:
        index._build_segment(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10 * batch.nbytes
