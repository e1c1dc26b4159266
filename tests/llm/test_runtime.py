"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from formline.llm.runtime import map_batches


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(1000, numPartitions=1).selectExpr(
        "concat(id, repeat(' made up', 2500)) AS text"
    )
    batch_stats = map_batches(
        docs, measure_batches, "rows bigint, size bigint"
    ).collect()
    assert sum(batch.rows for batch in batch_stats) == 1000
    assert max(batch.size for batch in batch_stats) < 3_000_000
