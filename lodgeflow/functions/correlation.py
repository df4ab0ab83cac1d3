"""Correlation key of a log line: the ``[PFX: info:dcx:seq]`` tag.

Only the first tag of a line counts.  The number of colons in it, including the
one after ``PFX``, decides how it is read:

===========  ================  ===========  ==============
colons       simple_info       dcx_id       seq_nb
===========  ================  ===========  ==============
0 (no tag)   ``noSimpleInfo``  ``noDCXid``  ``NoSeqNbFound``
1            tag body          ``noDCXid``  ``NoSeqNbFound``
3            first part        second part  third part
other        ``not0_1_3``      ``not0_1_3`` ``NoSeqNbFound``
===========  ================  ===========  ==============

Miss values are ordinary keys: every response without a tag shares the key
(``noDCXid``, ``NoSeqNbFound``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.functions import fields as FS
from lodgeflow.functions.text import count_matches


def pfx_tag(text: Column) -> Column:
    """The first correlation tag of the text, or null."""
    return F.regexp_substr(text, F.lit(FS.PFX_TAG))


def _parts(tag: Column) -> dict[str, Column]:
    # The body is the tag without "[PFX:", the one whitespace character after it
    # and the closing bracket; it holds no whitespace, so it is already trimmed.
    body = F.regexp_extract(tag, FS.PFX_BODY, 1)
    colons = F.coalesce(count_matches(tag, ":"), F.lit(0))
    return {"tag": tag, "body": body, "colons": colons}


def correlation_columns(text: Column, with_tag: bool = False, tag: Column | None = None) -> list[Column]:
    """Columns ``dcx_id`` and ``seq_nb``; with ``with_tag`` also the tag, colons and info.

    ``tag`` may pass the line's tag computed once beforehand (see ``pfx_tag``).
    Both key columns are never null, which keeps the optimizer from copying
    their expressions into inferred null filters.
    """
    p = _parts(pfx_tag(text) if tag is None else tag)
    colons, body = p["colons"], p["body"]

    def part(n: int) -> Column:
        return F.split_part(body, F.lit(":"), F.lit(n))

    simple_info = (
        F.when(colons == 0, F.lit(FS.NO_SIMPLE_INFO))
        .when(colons == 1, body)
        .when(colons == 3, part(1))
        .otherwise(F.lit(FS.ODD_TAG))
    )
    dcx_id = (
        F.when(colons.isin(0, 1), F.lit(FS.NO_DCX_ID))
        .when(colons == 3, part(2))
        .otherwise(F.lit(FS.ODD_TAG))
    )
    seq_nb = F.when(colons == 3, part(3)).otherwise(F.lit(FS.NO_SEQ_NB))
    cols = [
        F.coalesce(dcx_id, F.lit("")).alias("dcx_id"),
        F.coalesce(seq_nb, F.lit("")).alias("seq_nb"),
    ]
    if with_tag:
        cols = [
            F.coalesce(p["tag"], F.lit(FS.NO_TAG)).alias("pfx_tag"),
            colons.cast("int").alias("pfx_colons"),
            simple_info.alias("simple_info"),
        ] + cols
    return cols


def dcx_id_column(text: Column) -> Column:
    return correlation_columns(text)[0]
