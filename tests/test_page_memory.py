"""Test that page parsing memory usage is bounded by chunk size rather than batch size."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import col

from formline.functions import markup
from formline.functions.markup import Each, Selector
from formline.session import BATCH_BYTES_SETTING, MAX_BATCH_BYTES


def test_chunked_parsing_limits_peak_python_memory():
    # Synthetic pages, 20 MB in total.
    texts = [f"{i} " + "x" * 20_000 for i in range(1000)]
    pages = pa.array([*(f"<article><p>{text}" for text in texts), None])
    result_type = pa.struct({"texts": pa.list_(pa.string())})
    tracemalloc.start()
    chunks = list(
        markup.parse_pages(
            pages, Selector("article"), {"texts": Each(Selector("p"))}, result_type
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 5_000_000
    assert pa.concat_arrays(chunks).to_pylist() == [
        *({"texts": [text]} for text in texts),
        None,
    ]


def test_page_batch_size_is_capped_unless_configured(spark, configure):
    def get_effective_batch_bytes() -> str:
        markup.extract_fields(
            col("html"), Selector("article"), texts=Each(Selector("p"))
        )
        return spark.conf.get(BATCH_BYTES_SETTING)

    configure({BATCH_BYTES_SETTING: "9000000"})
    assert get_effective_batch_bytes() == "9000000"
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert get_effective_batch_bytes() == str(MAX_BATCH_BYTES)
