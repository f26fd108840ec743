"""Ballot labels, percentages and party-line rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quorum.schemas import CAST_LABELS, KEPT_LABELS, OTHER, TIE


def normalize_vote(vote: Column, labels=KEPT_LABELS) -> Column:
    """Keep a known label exactly as written; anything else, NULL included, is OTHER."""
    return F.when(vote.isin(*labels), vote).otherwise(F.lit(OTHER))


def list_votes_map(list_votes: Column) -> Column:
    """A ballot's list votes (option number -> label) without NULL labels.

    The declared ballot schema reads `listVotes` as a map, so option numbers stay
    data rather than becoming field names.
    """
    return F.map_filter(list_votes, lambda option, label: label.isNotNull())


def did_vote(vote_normalized: Column) -> Column:
    """True for a cast vote (YES, NO, ABSTAIN), false otherwise (never NULL)."""
    return F.coalesce(vote_normalized.isin(*CAST_LABELS), F.lit(False))


def round2(x: Column) -> Column:
    """Round a double half-up to two decimals on its exact binary value.

    Away from a decimal midpoint (`d.dd5`), `floor(x * 100 + 0.5) / 100` is exact:
    the product's rounding error is far smaller than the distance to the midpoint,
    and the division returns the double nearest to the two-decimal result.  Within
    1e-6 of a midpoint (and for negative values) Spark's `round` is used; it rounds
    the shortest decimal string of the double, which differs from the exact value
    only when that string ends exactly on the midpoint while the double lies just
    below it.  For those the sign of `x - k/200` is decided exactly with a
    Veltkamp split of `x` (both halves times 200 are exact doubles), and the lower
    neighbour is taken when `x` is below.  The string test only runs for values
    that pass the cheap arithmetic test.
    """
    hundredfold = x * F.lit(100.0)
    fraction = hundredfold - F.floor(hundredfold)
    near_midpoint = (x < F.lit(0.0)) | (F.abs(fraction - F.lit(0.5)) < F.lit(1e-6))
    fast = F.floor(hundredfold + F.lit(0.5)).cast("double") / F.lit(100.0)
    k = F.round(x * F.lit(200.0)).cast("long")
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    below = (hi * F.lit(200.0) - k.cast("double")) < -(lo * F.lit(200.0))
    on_midpoint = x.cast("string").rlike(r"^[0-9]+\.[0-9][0-9]5$")
    lower_neighbour = ((k - F.lit(1)) / F.lit(2)).cast("long").cast("double") / F.lit(100.0)
    exact = F.when(on_midpoint & below, lower_neighbour).otherwise(F.round(x, 2))
    return F.when(near_midpoint, exact).otherwise(fast)


def percentage(num: Column, den: Column) -> Column:
    """`num / den * 100` in doubles, rounded half-up to two decimals; NULL when `den` is 0."""
    return round2(F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0))


def mean_pct(flag: Column) -> Column:
    """Aggregate: mean of a boolean flag over its non-NULL values as a rounded percentage."""
    return round2(F.avg(flag.cast("double")) * F.lit(100.0))


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where `cond` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def party_line_simple(yes: Column, no: Column, abstain: Column, voted: Column, n_max: Column, max_votes: Column) -> Column:
    """Plurality label of a club: NULL if nobody voted, TIE if the top count is shared."""
    return (
        F.when(voted == 0, F.lit(None).cast("string"))
        .when(n_max > 1, F.lit(TIE))
        .when(yes == max_votes, F.lit("YES"))
        .when(no == max_votes, F.lit("NO"))
        .when(abstain == max_votes, F.lit("ABSTAIN"))
    )


def party_line_strict(simple: Column, cohesion_voted: Column, threshold: float = 70.0) -> Column:
    """The simple line when rounded cohesion is strictly above `threshold` and it is not a tie."""
    return F.when((cohesion_voted > F.lit(threshold)) & (simple != F.lit(TIE)), simple)


def agrees_voted(line: Column, vote_normalized: Column) -> Column:
    """Ballot matches the line; NULL unless both the line and the ballot are cast labels."""
    return F.when(line.isin(*CAST_LABELS) & vote_normalized.isin(*CAST_LABELS), vote_normalized == line)


def agrees_all(line: Column, vote_normalized: Column) -> Column:
    """Ballot matches a real (cast-label) line; false otherwise, never NULL."""
    return F.coalesce(line.isin(*CAST_LABELS) & (vote_normalized == line), F.lit(False))
