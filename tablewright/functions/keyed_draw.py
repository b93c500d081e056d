"""Repeatable random draws keyed by a row's identity.

``DataFrame.sample`` and ``randomSplit`` draw per partition, so their result
changes when the input is laid out differently or a task is recomputed after
an executor is lost.  Here each row's draw is a hash of a salt and its key:
the same row gets the same number on every run, in any partition, on any
executor.  The number is the first 32 bits of ``md5(salt || ':' || key)``
scaled into [0, 1).  Different purposes use different salts (``sample:<seed>``,
``split:<seed>``) so that a sample and a split with one seed are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def keyed_uniform(key: Column | str, salt: str) -> Column:
    """A double in [0, 1) fixed by ``salt`` and the row's ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_TO_32)


def sample_salt(seed: int) -> str:
    return f"sample:{seed}"


def split_salt(seed: int) -> str:
    return f"split:{seed}"
