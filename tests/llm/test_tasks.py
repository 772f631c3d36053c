from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from deedbook.llm import tasks

MAX_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SIZES_SCHEMA = "length BIGINT, held BIGINT"


@pytest.fixture
def unset_limit(spark, settings):
    """Reset the Arrow batch size limit to Spark's default, regardless of earlier session state."""
    with settings({MAX_BATCH_BYTES_CONFIG_KEY: 1}):
        spark.conf.unset(MAX_BATCH_BYTES_CONFIG_KEY)
        yield


def measure_sizes_in_worker(
    spark, row_count: int, length_expr: str, by_column: bool = True
) -> list:
    """Return each text's `length` and its batch's buffer size (`held`) for a single partition."""

    def measure_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), [texts.get_total_buffer_size()] * len(texts)]

    texts_df = spark.range(0, row_count, 1, 1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    if by_column:
        return tasks.map_columns(
            texts_df, ["text"], measure_batch, SIZES_SCHEMA
        ).collect()
    return tasks.map_batches(
        texts_df, lambda batch: measure_batch(batch["text"]), SIZES_SCHEMA
    ).collect()


@pytest.mark.parametrize("by_column", [True, False])
def test_worker_batches_stay_within_byte_limit(spark, unset_limit, by_column):
    rows = measure_sizes_in_worker(spark, 3_000, "10000", by_column)
    assert [row.length for row in rows] == [10_000] * 3_000
    assert max(row.held for row in rows) <= tasks.BATCH_BYTES


def test_text_exceeding_batch_limit_is_not_truncated(spark, unset_limit):
    oversized_length = 2 * tasks.BATCH_BYTES
    rows = measure_sizes_in_worker(spark, 3, f"if(id = 1, {oversized_length}, 5)")
    assert [row.length for row in rows] == [5, oversized_length, 5]


def test_respects_user_configured_batch_size(spark, settings):
    with settings({MAX_BATCH_BYTES_CONFIG_KEY: 50_000}):
        rows = measure_sizes_in_worker(spark, 100, "10000")
    assert len(rows) == 100 and max(row.held for row in rows) < 70_000


def test_worker_releases_unused_memory_when_task_ends(monkeypatch):
    pools = {"default_memory_pool": Mock(), "system_memory_pool": Mock()}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    batches = [pa.record_batch({"n": [1, 2]}), pa.record_batch({"n": [3]})]
    assert list(tasks._run_task(lambda batch: batch, batches)) == batches
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
