"""Memo keyword matching and existence flags.

A memo matches when it contains any keyword. The keyword table is a small
master, so the match normally runs as a broadcast nested-loop *existence*
join: every bank line is streamed once past the broadcast keywords and
gains a boolean, without any shuffle of the bank lines and without emitting
line/keyword pairs. LIKE-style keywords are compiled into one alternation so
the regex is compiled once per task, not once per pair.

Above ``MAX_BROADCAST_KEYWORDS`` the keywords are not broadcast. Each keyword
then gets an anchor (the keyword itself, or the longest literal run of a
LIKE pattern), memos are exploded into their distinct n-grams, and the two
meet in an equi-join on (gram length, gram) followed by the exact test.
Only patterns without any literal character (such as ``%`` or ``[Q3]``)
are tested one by one, broadcast when they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.status import is_active
from ..functions.text import like_to_regex, strip_ws
from ..sizing import is_small

LITERAL, LIKE_V2, LIKE_V6 = "literal", "like_v2", "like_v6"
MODES = (LITERAL, LIKE_V2, LIKE_V6)

# Most keywords a memo is tested against one by one on every executor.
MAX_BROADCAST_KEYWORDS = 10_000


def with_exists_flag(left: DataFrame, right: DataFrame, condition: str, out: str) -> DataFrame:
    """Add ``out``: whether some row of ``right`` satisfies ``condition`` for the row.

    ``condition`` is SQL over aliases ``l`` (left row) and ``r`` (right row).
    Catalyst plans it as an existence join, so each left row appears once.
    """
    spark = left.sparkSession
    return spark.sql(
        f"SELECT l.*, EXISTS (SELECT 1 FROM {{r}} r WHERE {condition}) AS `{out}` FROM {{l}} l",
        l=left,
        r=right,
    )


def active_keywords(memo_filter: DataFrame) -> DataFrame:
    """Active filter contents trimmed of Unicode white space, blanks dropped, each once."""
    return (
        memo_filter.where(is_active())
        .select(strip_ws("content").alias("keyword"))
        .where(F.col("keyword") != "")
        .distinct()
    )


def like_keywords(memo_filter: DataFrame, allow_empty: bool) -> DataFrame:
    """Active contents, untrimmed, with their LIKE pattern as a regex (one row per filter row)."""
    kw = memo_filter.where(is_active() & F.col("content").isNotNull())
    if not allow_empty:
        kw = kw.where(F.col("content") != "")
    return kw.select(F.col("content").alias("keyword"), like_to_regex("content").alias("pattern"))


def combined_pattern(patterns: DataFrame) -> DataFrame:
    """One row holding the alternation of every pattern; no row when there is none."""
    return (
        patterns.agg(F.collect_set("pattern").alias("ps"))
        .where(F.size("ps") > 0)
        .select(F.concat(F.lit("(?:"), F.array_join("ps", "|"), F.lit(")")).alias("rx"))
    )


# Longest gram used to meet memos and keyword anchors in the shuffle path.
GRAM = 3


def literal_anchor(pattern) -> Column:
    """The longest run of literal characters of a LIKE pattern ('' when there is none)."""
    tokens = F.regexp_extract_all(pattern, F.lit(r"(?s)\[[^\]]+\]|."), 0)

    def wild(t: Column) -> Column:
        return (t == "%") | (t == "_") | (t.startswith("[") & (F.length(t) > 2) & (t != "[^]"))

    marked = F.array_join(F.transform(tokens, lambda t: F.when(wild(t), F.lit("\u0000")).otherwise(t)), "")
    runs = F.array_sort(F.split(marked, "\u0000"), lambda a, b: F.length(b) - F.length(a))
    return F.coalesce(F.try_element_at(runs, F.lit(1)), F.lit(""))


def memo_grams(lines: DataFrame, memo: str, key: str) -> DataFrame:
    """(key, g, gram) for every distinct substring of length g = 1..GRAM of each memo."""
    parts = []
    for g in range(1, GRAM + 1):
        grams = F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(memo) - g + 1, F.lit(1))),
                lambda i: F.substring(F.col(memo), i, g),
            )
        )
        parts.append(
            lines.where(F.length(memo) >= g).select(key, F.lit(g).alias("_g"), F.explode(grams).alias("_gram"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def anchored_pairs(lines: DataFrame, keywords: DataFrame, anchor, condition: str, memo: str = "memo",
                   key: str = "txn_id") -> DataFrame:
    """Matching (line, keyword) pairs through an n-gram equi-join; no side is broadcast.

    ``anchor`` is a column of ``keywords`` that every match must contain;
    rows with an empty anchor are left out (the caller handles them).
    ``condition`` is the exact test over aliases ``l`` and ``r``.
    """
    kw = keywords.withColumn("_anchor", anchor).where(F.length("_anchor") > 0)
    kw = kw.withColumn("_g", F.least(F.length("_anchor"), F.lit(GRAM))).withColumn(
        "_gram", F.expr("substring(_anchor, 1, _g)")
    )
    cand = memo_grams(lines.where(F.col(memo).isNotNull()).select(key, memo), memo, key)
    # A keyword has one anchor gram and a memo lists each gram once, so every
    # (line, keyword row) candidate appears exactly once; repeated keyword rows stay repeated.
    pairs = cand.join(kw, ["_g", "_gram"]).select(key, *keywords.columns)
    spark = lines.sparkSession
    return spark.sql(
        f"SELECT l.*, r.* FROM {{l}} l JOIN {{r}} r ON l.`{key}` = r.`_k` AND ({condition})",
        l=lines,
        r=pairs.withColumnRenamed(key, "_k"),
    ).drop("_k")


def _hits_without_broadcast(lines: DataFrame, keywords: DataFrame, anchor, condition: str, memo: str,
                            out: str, key: str = "txn_id") -> DataFrame:
    """Flag lines through the n-gram path, plus the exact test of anchorless patterns."""
    hits = keyword_pairs(lines, keywords, condition, anchor, memo, key).select(key).distinct().withColumn(out, F.lit(True))
    return lines.join(hits, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def with_keyword_hit(lines: DataFrame, memo_filter: DataFrame, mode: str, out: str = "keyword_hit",
                     memo: str = "memo") -> DataFrame:
    """Add a boolean keyword-hit column under one of the three matching rules.

    ``literal``: trimmed active keywords, case-sensitive substring of the memo
    (NULL memo as ''). ``like_v2``: untrimmed contents as LIKE patterns, empty
    contents skipped, NULL memo never hits. ``like_v6``: as like_v2, but an
    empty content matches every non-NULL memo.
    """
    if mode == LITERAL:
        kws = active_keywords(memo_filter)
        cond = f"contains(coalesce(l.`{memo}`, ''), r.keyword)"
        if not is_small(kws, MAX_BROADCAST_KEYWORDS):
            return _hits_without_broadcast(lines, kws, F.col("keyword"), cond, memo, out)
        return with_exists_flag(lines, F.broadcast(kws), cond, out)
    if mode in (LIKE_V2, LIKE_V6):
        pats = like_keywords(memo_filter, allow_empty=(mode == LIKE_V6)).select("keyword", "pattern").distinct()
        if not is_small(pats, MAX_BROADCAST_KEYWORDS):
            cond = f"l.`{memo}` RLIKE concat('(?s)', r.pattern)"
            return _hits_without_broadcast(lines, pats, literal_anchor(F.col("keyword")), cond, memo, out)
        rx = F.broadcast(combined_pattern(pats.select("pattern")))
        return with_exists_flag(lines, rx, f"l.`{memo}` RLIKE concat('(?s)', r.rx)", out)
    raise ValueError(f"unknown matching mode {mode!r}")


def keyword_match(bank: DataFrame, memo_filter: DataFrame, inputs_unique: bool = False) -> DataFrame:
    """Three rows per distinct bank line: its keyword hit under each matching mode."""
    lines = bank.select("txn_id", "memo")
    if not inputs_unique:
        lines = lines.distinct()
    for mode in MODES:
        lines = with_keyword_hit(lines, memo_filter, mode, out=f"hit_{mode}")
    return lines.select(
        "txn_id",
        F.expr(
            "stack(3, 'literal', hit_literal, 'like_v2', hit_like_v2, 'like_v6', hit_like_v6)"
            " AS (mode, keyword_hit)"
        ),
    )


def keyword_pairs(lines: DataFrame, keywords: DataFrame, condition: str, anchor=None, memo: str = "memo",
                  key: str = "txn_id") -> DataFrame:
    """Matching (line, keyword) pairs only.

    A small keyword side is broadcast (size checked). A larger one goes
    through the n-gram equi-join on ``anchor``; its anchorless keywords are
    tested against every line, whatever their number.
    """
    if is_small(keywords, MAX_BROADCAST_KEYWORDS):
        spark = lines.sparkSession
        return spark.sql(f"SELECT l.*, r.* FROM {{l}} l JOIN {{r}} r ON {condition}", l=lines, r=F.broadcast(keywords))
    if anchor is None:
        # Only the exact test is left for patterns without a literal character; Spark picks the join.
        return lines.sparkSession.sql(f"SELECT l.*, r.* FROM {{l}} l JOIN {{r}} r ON {condition}", l=lines, r=keywords)
    anchored = anchored_pairs(lines, keywords, anchor, condition, memo, key)
    loose = keywords.withColumn("_anchor", anchor).where(F.length("_anchor") == 0).drop("_anchor")
    return anchored.unionByName(keyword_pairs(lines, loose, condition, None, memo, key))
