"""String expressions used by the sync rules; all are JVM-side Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, next line (U+0085) and the separator categories Zs, Zl, Zp
# (space, no-break space, ideographic space U+3000 and the other wide spaces).
WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_TRIM_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends (Spark's trim only removes ASCII space)."""
    return F.regexp_replace(col_(c), _TRIM_PATTERN, "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def has_text(c) -> Column:
    """True for text that is not NULL and not white space only."""
    return ~is_blank(c)


def nz(c) -> Column:
    """NULL text as the empty string."""
    return F.coalesce(col_(c), F.lit(""))


def text_of(c) -> Column:
    """A value as text, NULL as the empty string."""
    return F.coalesce(col_(c).cast("string"), F.lit(""))


def same_text(a, b) -> Column:
    """Text equality where NULL equals the empty string."""
    return text_of(a) == text_of(b)


def equals_ignore_case(c, names) -> Column:
    """Case-insensitive equality against one or more names; NULL reads as ''."""
    lowered = [n.lower() for n in names]
    return F.lower(nz(c)).isin(lowered)


# T-SQL LIKE tokens: a bracketed character set, or any single character.
_LIKE_TOKEN = r"(?s)\[[^\]]+\]|."
_REGEX_META = r"([^\p{L}\p{N}])"
# Members of a set: a range, or any single character.
_SET_MEMBER = r"(?s).-.|."


def like_to_regex(pattern) -> Column:
    """Translate a T-SQL LIKE fragment into a Java regular expression.

    ``%`` is any run, ``_`` one character, ``[..]`` one character of the set
    (``[^..]`` one character outside it; a backward range such as ``z-a`` holds none); everything else, backslash
    included, is literal. The result is used with ``rlike`` (a find, not a
    full match), which gives the ``'%' + pattern + '%'`` semantics of the
    audit views. Case is significant. Callers add the DOTALL flag ``(?s)`` so
    that ``%`` and ``_`` also match line breaks.
    """
    tokens = F.regexp_extract_all(col_(pattern), F.lit(_LIKE_TOKEN), 0)

    def piece(t: Column) -> Column:
        inner = F.substring(t, 2, F.length(t) - 2)
        negated = inner.startswith("^") & (F.length(inner) > 1)
        set_body = F.when(negated, F.substring(inner, 2, F.length(inner) - 1)).otherwise(inner)
        members = F.regexp_extract_all(set_body, F.lit(_SET_MEMBER), 0)
        first, last = (lambda m: F.substring(m, 1, 1)), (lambda m: F.substring(m, 3, 1))

        def quoted(x: Column) -> Column:
            return F.regexp_replace(x, _REGEX_META, r"\\$1")

        # A range that runs backwards, such as z-a, holds no character.
        members = F.filter(members, lambda m: (F.length(m) < 3) | (first(m) <= last(m)))
        body = F.array_join(
            F.transform(members, lambda m: F.when(F.length(m) < 3, quoted(m)).otherwise(F.concat(quoted(first(m)), F.lit("-"), quoted(last(m))))), ""
        )
        bracket = (
            F.when(body != "", F.concat(F.lit("["), F.when(negated, F.lit("^")).otherwise(F.lit("")), body, F.lit("]")))
            .when(negated, F.lit("."))
            .otherwise(F.lit("(?!)"))
        )
        return (
            F.when(t == "%", F.lit(".*"))
            .when(t == "_", F.lit("."))
            .when(t.startswith("[") & (F.length(t) > 2) & (inner != "^"), bracket)
            .otherwise(F.concat(F.lit(r"\Q"), t, F.lit(r"\E")))
        )

    return F.array_join(F.transform(tokens, piece), "")
