"""Member names and the cross-term person identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polish lower-case letters and the ASCII letters they fold to, position by position.
POLISH_LETTERS = "ąćęłńóśźż"
ASCII_FOLDS = "acelnoszz"


def normalize_name(name: Column) -> Column:
    """Lower-case, fold Polish letters, drop everything but a-z and space, squeeze spaces.

    Nothing is trimmed: a leading or trailing space survives as one space.
    """
    folded = F.translate(F.lower(name), POLISH_LETTERS, ASCII_FOLDS)
    return F.regexp_replace(F.regexp_replace(folded, "[^a-z ]", ""), " +", " ")


def person_id(first_name: Column, last_name: Column, birth_date: Column) -> Column:
    """Hex SHA-256 of `first|last|birth_date` over normalised names, skipping NULL parts.

    Letter case and Polish accents do not change the identity, so the same person
    keeps one id across terms even when the roster spells the name differently.
    """
    joined = F.concat_ws("|", normalize_name(first_name), normalize_name(last_name), birth_date)
    return F.sha2(joined, 256)
