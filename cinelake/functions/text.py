"""Text expressions: catalog title keys and literal-safe LIKE patterns."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks that hold precomposed Latin letters: Latin-1 Supplement, Latin
# Extended-A/B, IPA-adjacent Latin Extended Additional (Vietnamese lives here).
_LATIN_BLOCKS = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


def _fold_table() -> tuple[str, str]:
    """Precomposed letters and the ASCII letter or digit their NFD form starts with.

    Generated from the Unicode database rather than written out: a character
    whose canonical decomposition is an ASCII letter or digit followed by
    combining marks maps to that letter, lower-cased.
    """
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi):
            ch = chr(cp).lower()
            if len(ch) != 1:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and ("a" <= base <= "z" or "0" <= base <= "9"):
                if ch not in src:
                    src.append(ch)
                    dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


def title_key(name: Column) -> Column:
    """Catalog key of a title.

    Lower-case, drop accents and combining marks (canonical decomposition),
    map ``đ`` to ``d``, then keep only ``a-z``, ``0-9`` and ``,``. A title in
    a non-Latin script yields the empty string.
    """
    folded = F.translate(F.lower(name), _FOLD_SRC + "đ", _FOLD_DST + "d")
    return F.regexp_replace(folded, r"[^a-z0-9,]", "")


def like_literal_backslashes(text: Column | str) -> Column:
    """Escape backslashes so LIKE/ILIKE treat them literally (``%`` and ``_`` stay wildcards)."""
    col = F.lit(text) if isinstance(text, str) else text
    return F.replace(col, F.lit("\\"), F.lit("\\\\"))


def contains_pattern(text: str) -> str:
    """An ILIKE pattern for 'contains ``text``' with ``%``/``_`` kept as wildcards."""
    return "%" + text.replace("\\", "\\\\") + "%"


def blank(c: Column) -> Column:
    """True when a value is missing: null, or the empty string for text."""
    return c.isNull() | (c.cast("string") == F.lit(""))


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, date or ISO text.

    Built from text, so neither the Python process's zone nor the session
    zone shifts it.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
