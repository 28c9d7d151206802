from __future__ import annotations

from pyspark.sql.functions import xxhash64

from keepline.llm import bloom


def test_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = bloom.build_bloom_filter(
        spark.range(20_000).select(xxhash64("id")), 20_000
    )(xxhash64("id"))
    assert spark.range(20_000).filter(might_contain).count() == 20_000
    assert spark.range(20_000, 520_000).filter(might_contain).count() < 500


def test_returns_none_when_filter_exceeds_size_limit(spark):
    assert bloom.build_bloom_filter(spark.range(1), 3 * bloom.MAX_FILTER_BYTES) is None
