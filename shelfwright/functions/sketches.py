"""HyperLogLog sketches: bounded-size approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

# 2 ** 14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate function: build an HLL sketch, hashing first so empty strings aren't skipped."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Aggregate function: merge the sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
