"""Column expressions for searching raw message text.

Every field of a log line is read with the same rule: the first match of a
pattern in the searched text, else a fixed miss value.  An empty capture is a
hit and stays ``''``.  All helpers here are built-in Spark expressions, so they
run inside whole-stage code generation on the executors.

Patterns are Java regular expressions and are passed to Spark as literals (not
through SQL text), so backslashes reach the regex engine unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def first_group(text: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern`` in ``text``; null when nothing matches.

    ``regexp_substr`` stops at the first match, and the group is then read from
    that short match only, so a long line is scanned once per field.
    """
    hit = F.regexp_substr(text, F.lit(pattern))
    return F.regexp_extract(hit, pattern, 1)


def first_or(text: Column, pattern: str, miss: str) -> Column:
    """Group 1 of the first match of ``pattern``, or ``miss`` when there is none."""
    return F.coalesce(first_group(text, pattern), F.lit(miss))


def each_first_or(texts: Column, fields: dict[str, tuple[str, str]]) -> Column:
    """For each element of ``texts`` a struct of named values, each as ``first_or`` gives it.

    ``fields`` maps a name to its pattern and miss value.  Spark evaluates an expression inside a
    lambda as often as it is written there, so the matches are looked up first and read afterwards.
    """
    hits = F.transform(texts, lambda text: F.struct(
        *[F.regexp_extract(text, pattern, 0).alias(name) for name, (pattern, _) in fields.items()]
    ))
    return F.transform(hits, lambda hit: F.struct(*[
        F.when(hit[name] == "", F.lit(miss)).otherwise(F.regexp_extract(hit[name], pattern, 1)).alias(name)
        for name, (pattern, miss) in fields.items()
    ]))


def whole_or(text: Column, pattern: str, miss: str) -> Column:
    """The whole first match of ``pattern``, markup included, or ``miss``."""
    return F.coalesce(F.regexp_substr(text, F.lit(pattern)), F.lit(miss))


def count_matches(text: Column, pattern: str) -> Column:
    """Number of non-overlapping matches of the regex ``pattern`` in ``text``."""
    return F.regexp_count(text, F.lit(pattern))


def fragments(text: Column, tag: str) -> Column:
    """Split ``text`` on the literal ``tag`` after removing trailing runs of it.

    This is the split of a string that drops trailing empty pieces: ``a<t>b<t><t>``
    gives ``[a, b]`` and an empty text gives one empty piece.  Spark's ``split``
    keeps trailing empty strings, so the trailing tags are cut first, from texts that
    have any.  ``tag`` must hold no regex metacharacters.
    """
    trimmed = F.regexp_replace(text, F.lit("(?:" + tag + r")+\z"), F.lit(""))
    return F.split(F.when(F.endswith(text, F.lit(tag)), trimmed).otherwise(text), tag)


def drop_last_unless(pieces: Column, keep_marker: str) -> Column:
    """Drop the last array element unless it contains the literal ``keep_marker``."""
    last = F.get(pieces, F.size(pieces) - 1)
    keep_all = F.coalesce(last.contains(keep_marker), F.lit(False))
    return F.when(keep_all, pieces).otherwise(
        F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    )
