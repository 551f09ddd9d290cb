"""Text column functions with JVM string semantics.

The activity and learner data come from Java systems, so lengths, hashes and
token splits follow ``java.lang.String``:

* lengths count UTF-16 code units, so a character outside the basic plane counts 2
  (Spark's ``length`` counts code points);
* the string hash is ``String.hashCode``: ``h = 31 * h + unit`` over UTF-16 code
  units with signed 32-bit wrap-around (Spark's ``hash`` is Murmur3);
* token splits break at each ASCII white-space character and drop trailing empty
  tokens, like ``String.split`` with its default limit.

All of them are built-in expressions, so they stay inside whole-stage codegen or,
for the hash, a JVM higher-order function; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR (Java's \s).
ASCII_WS_CHARS = " \t\n\x0b\f\r"
ASCII_WS_CLASS = r"[ \t\n\x0B\f\r]"

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units; NULL stays NULL, empty text is 0."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def longer_than(s: Column | str, n: int | Column) -> Column:
    """True when ``s`` has strictly more than ``n`` UTF-16 code units; NULL for NULL."""
    limit = n if isinstance(n, Column) else F.lit(n)
    return utf16_length(s) > limit


def split_tokens(s: Column | str) -> Column:
    """Lower-case ``s`` and split it at each ASCII white-space character.

    Leading and inner empty tokens stay, trailing ones are dropped; empty text gives
    ``[""]`` and white space only gives ``[]``.  Non-ASCII spaces such as U+3000 do
    not split.  NULL gives NULL.
    """
    lowered = F.lower(_col(s))
    stripped = F.rtrim(lowered, F.lit(ASCII_WS_CHARS))
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ASCII_WS_CLASS, -1))
    )


def java_string_hash(s: Column | str) -> Column:
    """``java.lang.String.hashCode`` of ``s`` as a signed 32-bit INT; NULL for NULL.

    The fold runs over code points; a supplementary code point contributes its two
    surrogate code units, which is exactly the UTF-16 unit sequence.
    """
    chars = F.split(_col(s), "", -1)

    def step(h: Column, ch: Column) -> Column:
        cp = F.ascii(ch).cast("bigint")
        off = cp - 0x10000
        high = F.lit(0xD800) + F.shiftright(off, 10)
        low = F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))
        return F.when(
            cp > 0xFFFF, (h * 961 + high * 31 + low) % _TWO_32
        ).otherwise((h * 31 + cp) % _TWO_32)

    def signed(h: Column) -> Column:
        return ((h + _TWO_31) % _TWO_32 - _TWO_31).cast("int")

    # The empty string splits into [""], whose single step adds 0.
    return F.aggregate(chars, F.lit(0).cast("bigint"), step, signed)


def hash_bucket(s: Column | str, n: int) -> Column:
    """Non-negative remainder of the Java string hash by ``n``; NULL keys go to 0."""
    return F.coalesce(F.pmod(java_string_hash(s), F.lit(n)), F.lit(0)).cast("int")
