"""Window keys: the SHA-256 of the raw bound texts and the series code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Series code of the national reading; regional series use their own codes.
NATIONAL = "NATIONAL"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def window_key(from_ts, to_ts, scope=None) -> Column:
    """Lower-case hex SHA-256 of ``from|to|scope`` over the raw texts.

    ``from_ts``, ``to_ts`` and ``scope`` are columns or column names; without
    a scope the national code is used.  The texts are hashed before any
    parsing, so two spellings of one instant give two keys.  A NULL part gives
    a NULL key (``concat``, not ``concat_ws``, which would skip it).
    """
    s = F.lit(NATIONAL) if scope is None else _col(scope)
    return F.sha2(F.concat(_col(from_ts), F.lit("|"), _col(to_ts), F.lit("|"), s), 256)
