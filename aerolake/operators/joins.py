"""Join building blocks that hold up under hot keys and NULL keys.

Spark's adaptive execution splits a skewed partition only for inner joins, for the
preserved side of a left or right outer join and for the left side of semi and anti
joins; it cannot split either side of a FULL OUTER join.  ``full_outer_join``
therefore rewrites the full join as

    matched pairs (inner)  +  left rows without a match (anti)  +  right rows without a match (anti)

The anti joins compare against the *distinct* keys of the other side, so a key held
by a third of all rows arrives there as a single row.  Those keys are stored first:
adaptive execution splits no join that has an aggregate on one side, but it does split
one between two plain inputs, so the preserved side of every part is splittable.  Rows whose key holds a NULL never match: the inner part
is never joined: those rows are split off at the inputs and kept as they are, as a
full outer join keeps them.  Each input is scanned and shuffled once for its inner
and anti parts (the exchanges are reused).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int, stored: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Unless ``df`` is already a stored table (``stored``), it is computed once and
    checkpointed into the cluster's shared checkpoint folder, so the size check and
    the join read the stored rows instead of running the plan (often a full scan)
    again.  Beyond the bound the join is left to a shuffle and to adaptive execution.
    """
    if not stored:
        df = df.checkpoint(eager=True)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def stored_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``df``, checkpointed to shared storage, as the filter side of a
    semi or anti join that adaptive execution can split."""
    return df.select(*keys).distinct().checkpoint()


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    select_matched,
    select_left,
    select_right,
    left_null_keys: Sequence[str] | None = None,
    right_null_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Full outer equi-join where NULL keys never match, expressed skew-safely.

    ``select_*`` map the joined (or lone) rows to the output columns; they receive
    the DataFrame to project (with both sides' columns for the matched part).
    Column names of the two sides must not overlap.  ``*_null_keys`` name columns
    that are NULL exactly when a key is (for instance the raw column a key was cast
    from), so the NULL split can be pushed into the scan.
    """
    pairs = list(zip(left_keys, right_keys))
    left_ok = left.filter(_all_present(list(left_null_keys or []) + list(left_keys)))
    right_ok = right.filter(_all_present(list(right_null_keys or []) + list(right_keys)))
    cond = reduce(lambda a, b: a & b, [left_ok[lk] == right_ok[rk] for lk, rk in pairs])
    matched = select_matched(left_ok.join(right_ok, cond, "inner"))

    right_distinct = stored_keys(right_ok, right_keys)
    left_distinct = stored_keys(left_ok, left_keys)
    lcond = reduce(lambda a, b: a & b, [left_ok[lk] == right_distinct[rk] for lk, rk in pairs])
    rcond = reduce(lambda a, b: a & b, [right_ok[rk] == left_distinct[lk] for lk, rk in pairs])
    left_alone = left_ok.join(right_distinct, lcond, "left_anti")
    right_alone = right_ok.join(left_distinct, rcond, "left_anti")

    # Rows with a NULL key bypass the joins (filtered at the scan, so the inputs of
    # the inner and anti parts stay identical and their shuffles are shared).
    left_null = left.filter(~_all_present(left_null_keys or left_keys))
    right_null = right.filter(~_all_present(right_null_keys or right_keys))
    return (
        matched.unionByName(select_left(left_alone))
        .unionByName(select_left(left_null))
        .unionByName(select_right(right_alone))
        .unionByName(select_right(right_null))
    )


def _all_present(cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
