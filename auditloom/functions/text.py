"""Sanitize untrusted text for logging and compute digests of file contents."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
)

# Sanitized text is truncated to this length. Line breaks, tab, NUL and ESC could forge or hide log lines.
LOG_TEXT_LENGTH = 500
UNSAFE_LOG_CHARS = r"[\r\n\t\x00\x1b]"

# Hash algorithms that are strong enough to detect tampering.
SHA2_BITS = {"sha256": 256, "sha384": 384, "sha512": 512}
SHA3_NAMES = ("sha3_256", "sha3_384", "sha3_512")


def is_non_empty(text: Column | str) -> Column:
    """Check that `text` is neither null nor empty."""
    return octet_length(text) > 0


def log_safe(text: Column) -> Column:
    """Truncate `text` and replace each unsafe character with `_`. Null becomes 'None'."""
    return coalesce(
        regexp_replace(substring(text, 1, LOG_TEXT_LENGTH), UNSAFE_LOG_CHARS, "_"),
        lit("None"),
    )


def digest(content: Column, algorithm: str = "sha256") -> Column:
    """Return the lowercase hex digest of `content`. Algorithms weaker than SHA-256 are rejected."""
    if algorithm in SHA2_BITS:
        return sha2(content, SHA2_BITS[algorithm])
    if algorithm not in SHA3_NAMES:
        raise ValueError(
            f"Digest {algorithm!r} is refused; choose from {', '.join([*SHA2_BITS, *SHA3_NAMES])}"
        )

    # Spark has no built-in SHA-3 function.
    @arrow_udf("string")
    def sha3(bodies: pa.Array) -> pa.Array:
        digests = [
            body if body is None else hashlib.new(algorithm, body).hexdigest()
            for body in bodies.to_pylist()
        ]
        return pa.array(digests, pa.string())

    return sha3(content.cast("binary"))
