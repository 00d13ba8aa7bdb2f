"""Tests for the size limit on Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from aneroid.llm.staging import BATCH_BYTES, small_batches

SHORT, LONG = 2_000, 2 * BATCH_BYTES


def test_small_batches_limits_size_preserves_text_and_restores_config_on_exit(spark):
    length_expr = f"if(id = 2999, {LONG}, {SHORT})"
    docs = spark.range(3000, numPartitions=1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )

    def count_text_bytes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    def collect_batch_sizes() -> list[int]:
        return [
            row.n for row in docs.mapInArrow(count_text_bytes, "n BIGINT").collect()
        ]

    with small_batches(spark):
        *leading_sizes, last_size = collect_batch_sizes()
    assert max(leading_sizes) <= BATCH_BYTES + SHORT and last_size >= LONG
    assert (
        collect_batch_sizes()
        == [sum(leading_sizes) + last_size]
        == [2999 * SHORT + LONG]
    )
