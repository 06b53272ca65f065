"""Thread-safe, reference-counted overrides of boolean session settings."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_ORIGINAL_VALUES: dict[tuple[SparkSession, str], str | None] = {}


def enable_setting(spark: SparkSession, setting: str) -> None:
    """Enable a setting for the rest of the session, regardless of active ``switched_on`` blocks."""
    with _LOCK:
        if not _REF_COUNTS[spark, setting]:
            _ORIGINAL_VALUES[spark, setting] = spark.conf.get(setting, None)
        _REF_COUNTS[spark, setting] += 1
        spark.conf.set(setting, "true")


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a setting for the duration of the block.

    Settings are session-wide, so other threads see the change too. Blocks may nest and overlap;
    the original value is restored when the last one exits.
    """
    enable_setting(spark, setting)
    try:
        yield
    finally:
        with _LOCK:
            _REF_COUNTS[spark, setting] -= 1
            if not _REF_COUNTS[spark, setting]:
                del _REF_COUNTS[spark, setting]
                if (original := _ORIGINAL_VALUES.pop((spark, setting))) is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original)
