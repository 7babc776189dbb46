"""Column expressions for model scores."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, sqrt

# Compare means at this many decimal places so floating-point summation order cannot break a tie.
SCORE_DECIMALS = 12


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(add, columns)


def row_mean(columns: Sequence[Column]) -> Column:
    """Return the row-wise arithmetic mean of the columns, or null if any is null."""
    return row_sum(columns) / len(columns)


def row_stddev(columns: Sequence[Column], mean: Column) -> Column:
    """Return the row-wise population standard deviation of the columns, given their `mean`."""
    deviations = [column - mean for column in columns]
    return sqrt(row_mean([deviation * deviation for deviation in deviations]))


def round_score(score: Column) -> Column:
    """Round a mean score to the precision used for ranking."""
    return F.round(score, SCORE_DECIMALS)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def majority_vote(positive_votes: Column, total_votes: Column) -> Column:
    """Return 1 if more than half of the votes are positive, otherwise 0 (including ties)."""
    return (positive_votes * 2 > total_votes).cast("long")
