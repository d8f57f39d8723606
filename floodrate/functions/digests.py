"""Lowercase hex digests of file contents."""

import functools
import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrow_udf,
    lit,
    lower,
    map_concat,
    map_from_arrays,
    md5,
    sha1,
    sha2,
    size,
    when,
)
from pyspark.sql.types import MapType, StringType

_SPARK_DIGEST_FUNCTIONS = {"md5": md5, "sha1": sha1} | {
    f"sha{bits}": functools.partial(sha2, numBits=bits) for bits in (224, 256, 384, 512)
}

# Algorithms supported in a download plan. Checksums that use any other algorithm cannot be verified.
CHECKSUM_ALGORITHMS = [*_SPARK_DIGEST_FUNCTIONS, "sha3_256", "blake2b"]

DIGESTS_TYPE = MapType(StringType(), StringType())
ARROW_DIGESTS_TYPE = pa.map_(pa.string(), pa.string())


def normalize_algorithm(name: Column) -> Column:
    """Return the lowercased name if it is in ``CHECKSUM_ALGORITHMS``, otherwise null."""
    return when(lower(name).isin(CHECKSUM_ALGORITHMS), lower(name))


def is_available(algorithm: str) -> bool:
    """Check whether ``hashlib`` provides a fixed-length digest with this name."""
    try:
        return hashlib.new(algorithm).digest_size > 0
    except ValueError:
        return False


def compute_digests(content: Column, algorithms: Column) -> Column:
    """Return a map from each name in the ``algorithms`` array to the digest of ``content``.

    Content is sent from the JVM to Python only for rows that request an algorithm Spark does not support.
    """
    native_digests = [
        when(array_contains(algorithms, name), hash_fn(content))
        for name, hash_fn in _SPARK_DIGEST_FUNCTIONS.items()
    ]
    udf_algorithms = array_except(algorithms, lit(list(_SPARK_DIGEST_FUNCTIONS)))
    udf_digests = arrow_udf(_digest_batch, DIGESTS_TYPE)(
        when(size(udf_algorithms) > 0, content), udf_algorithms
    )
    return map_concat(
        map_from_arrays(lit(list(_SPARK_DIGEST_FUNCTIONS)), array(*native_digests)),
        udf_digests,
    )


def digest_chunks(chunks: Iterable[bytes], algorithms: Iterable[str]) -> dict[str, str]:
    """Hash a byte stream with multiple algorithms in a single pass."""
    hashers = {name: hashlib.new(name) for name in algorithms}
    for chunk in chunks if hashers else ():
        for hasher in hashers.values():
            hasher.update(chunk)
    return {name: hasher.hexdigest() for name, hasher in hashers.items()}


def _digest_batch(contents: pa.Array, algorithms: pa.Array) -> pa.Array:
    digests = [
        digest_chunks([content.as_buffer()], names)
        for content, names in zip(contents, algorithms.to_pylist())
    ]
    return pa.array(digests, ARROW_DIGESTS_TYPE)
