"""Resample sources to target weights using Poisson sampling.

A source's weight is its target share of the mixed corpus, in bytes of text. This determines the
expected number of copies of each of its documents. The actual count is sampled independently per
document, so no source has to be collected or ranked, regardless of its size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    nanvl,
    octet_length,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    xxhash64,
)

from foldwise.llm.texts import drop_null_ids, text_or_empty
from foldwise.operators.joins import lookup_join
from foldwise.sources.folders import materialize

# Standard deviations covered on each side of the mean. The remaining tail is below double precision.
_POISSON_TAIL_WIDTH = 12


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return `n_bytes` per `source`, including null. Counts one separator byte per text."""
    n_bytes = F.sum(octet_length(text_or_empty()) + 1).alias("n_bytes")
    return drop_null_ids(docs).groupBy("source").agg(n_bytes)


def compute_temperature_weights(docs: DataFrame, exponent: float) -> DataFrame:
    """Weight each `source` by its size raised to `exponent` (1 is proportional, 0 is uniform)."""
    return compute_source_sizes(docs).select(
        "source", F.pow("n_bytes", exponent).alias("weight")
    )


def compute_sampling_rates(
    docs: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Return the sampling `rate` each `source` needs to reach its target weight.

    Weights are relative, are summed per source, and are ignored for sources not in the corpus.
    Sources without a positive weight are omitted. The target size is `epochs` times the corpus.
    """
    sizes = compute_source_sizes(docs).withColumn("weight", lit(0.0))
    targets = weights.select(
        "source", lit(0).alias("n_bytes"), nanvl("weight", lit(0.0))
    )
    totals = [F.sum(name).alias(name) for name in ("n_bytes", "weight")]
    sources = materialize(
        sizes.union(targets).groupBy("source").agg(*totals).filter("n_bytes > 0")
    )
    weight = greatest("weight", lit(0.0))
    bytes_per_weight = (
        sources.agg(try_divide(F.sum("n_bytes"), F.sum(weight))).first()[0] or 0.0
    )
    rate = epochs * bytes_per_weight * weight / col("n_bytes")
    return sources.select("source", rate.alias("rate")).filter("rate > 0")


def mix_sources(
    docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Upsample or downsample each `source` to its target `weight` and shuffle the result.

    Keeps all input columns and adds the source's `rate`, a zero-based `copy_no`, and the
    `shuffle_key` used to sort the result. Sampling and keys are derived by hashing the seed and
    `doc_id`, so rows with the same id get the same draws and keys. Null is treated as its own
    source, and null and empty texts are sampled like any other.
    """
    poisson_udf = arrow_udf(_poisson_tables, "lowest int, cumulative array<double>")
    rates = compute_sampling_rates(docs, weights, epochs).select(
        _source_key(), "rate", poisson_udf("rate").alias("table")
    )
    keyed_docs = drop_null_ids(docs).select(_source_key(), struct("*").alias("doc"))
    doc_id = col("doc.doc_id")
    uniform = shiftrightunsigned(xxhash64(lit(seed), doc_id), 11) / 2.0**53
    n_copies = col("table.lowest") + size(
        F.filter("table.cumulative", lambda p: p <= uniform)
    )
    copies = (
        lookup_join(keyed_docs, rates, ["source_key"])
        .filter(col("rate").isNotNull())
        .select("doc", "rate", posexplode(array_repeat(lit(0), n_copies)))
    )
    new_fields = {
        "rate": col("rate"),
        "copy_no": col("pos"),
        "shuffle_key": xxhash64(lit(seed), doc_id, "pos"),
    }
    doc = col("doc")
    for name, value in new_fields.items():
        doc = doc.withField(name, value)
    return (
        copies.select(doc.alias("doc")).select("doc.*").orderBy("shuffle_key", "doc_id")
    )


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count."""
    half_width = _POISSON_TAIL_WIDTH * (math.sqrt(rate) + 1)
    counts = np.arange(
        max(math.floor(rate - half_width), 0), math.ceil(rate + half_width)
    )
    log_masses = np.append(0, np.log(rate / counts[1:]).cumsum())
    cumulative = np.exp(log_masses - log_masses.max()).cumsum()
    return int(counts[0]), cumulative / cumulative[-1]


def _poisson_tables(rates: pa.Array) -> pa.Array:
    data_type = pa.struct({"lowest": pa.int32(), "cumulative": pa.list_(pa.float64())})
    return pa.array(map(poisson_table, rates.to_pylist()), data_type)


def _source_key() -> Column:
    """Build a null-safe join key from `source`."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("source_key")
