"""Bitmaps of fixed size that tell Python workers which numbers are in a set, whatever the size of the set."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bitmap(numbers: DataFrame, size: int) -> Broadcast:
    """A bitmap of the one column of ``numbers``, which lie from 0 to ``size`` - 1, sent to all executors.

    Tasks build it in buckets, so the driver only receives ``size`` / 8 bytes at most.
    """
    number = F.col(numbers.columns[0]) + 1  # buckets begin with 1
    buckets = numbers.groupBy((F.bitmap_bucket_number(number) - 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bitmap = np.zeros(size // 8 + 4096, np.uint8)
    for bucket, bits in buckets.collect():
        bitmap[bucket * 4096:(bucket + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return numbers.sparkSession.sparkContext.broadcast(bitmap)


def in_bitmap(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return bitmap[numbers >> 3] >> (numbers & 7).astype(np.uint8) & 1 > 0
