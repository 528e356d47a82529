"""Title similarity for repost matching.

The score is the Ratcliff/Obershelp ratio 2*M/T of Python's ``difflib``
with its default junk heuristic: when the second text has 200 or more
characters, characters that occur in it more than ``1 + len // 100`` times
are ignored while seeking matching blocks. Arguments are ordered, so the
ratio is not symmetric. It runs as an Arrow-batched pandas UDF and only on
pairs that survive the blocking join.
"""

from difflib import SequenceMatcher

import pandas as pd

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def ratio(first: str, second: str) -> float:
    """Similarity of two texts in [0, 1]; two empty texts give 1.0."""
    return SequenceMatcher(None, first, second).ratio()


def _build_udf():
    # Built inside a function so the UDF is shipped by value and executors
    # need only the standard library, not this package.
    def score(first: pd.Series, second: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher as Matcher
        return pd.Series([Matcher(None, a, b).ratio() for a, b in zip(first, second)],
                         dtype="float64")
    return pandas_udf(score, "double")


_UDF = None


def title_ratio(first: Column, second: Column) -> Column:
    """Column of :func:`ratio` over two text columns, computed in Arrow batches."""
    global _UDF
    if _UDF is None:
        _UDF = _build_udf()
    return _UDF(first, second)
