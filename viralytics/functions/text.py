"""Tokenizers as Column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters (space, tab, newline, carriage return,
# form feed, vertical tab); other Unicode spaces are not separators.
ASCII_SPACE = "[ \\t\\n\\r\\f\\x0B]"

# Negation words of the sentiment model, as they read after stripping non-letters.
NEGATORS = (
    "not", "no", "never", "nor", "dont", "doesnt", "didnt", "isnt", "wasnt", "arent",
    "werent", "cant", "couldnt", "wont", "wouldnt", "shouldnt", "aint",
)

# A piece ending in one of these closes a negation scope.
SCOPE_END = "[.,!?;:]"


def split_terms(text: str | Column, stop_words: Column | None = None) -> Column:
    """Lower-cased ``text`` split on each single ASCII white-space character, with
    empty strings and ``stop_words`` (an array column) removed; order and repeats kept."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(c), ASCII_SPACE)
    if stop_words is None:
        return F.filter(parts, lambda t: t != F.lit(""))
    return F.filter(parts, lambda t: (t != F.lit("")) & ~F.array_contains(stop_words, t))


def _letters(piece: Column) -> Column:
    return F.regexp_replace(F.lower(piece), r"[^\p{L}]", "")


def letter_words(text: str | Column) -> Column:
    """Pieces of ``text`` between runs of Unicode white space, lower-cased and reduced to
    their letters; pieces without letters are empty strings."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(c, "(?U)\\s+"), _letters)


def sentiment_tokens(text: str | Column, negators: Sequence[str] = NEGATORS) -> Column:
    """Tokens of the sentiment model, with negation marking.

    Pieces are runs of non-white-space (Unicode white space, no-break space
    included); each piece is lower-cased and stripped of every non-letter,
    empty pieces are dropped.  After a negator, tokens get a ``not_`` prefix up
    to and including the piece that ends in ``. , ! ? ; :``; negators themselves
    are never prefixed.

    The text is first cut into clauses after each piece ending in scope-closing
    punctuation; inside a clause, every token after the first negator is in
    scope.  Everything is a linear pass of higher-order functions.
    """
    c = F.col(text) if isinstance(text, str) else text
    clauses = F.split(F.lower(c), f"(?U)(?<={SCOPE_END})\\s+")

    def clause_words(clause: Column) -> Column:
        # Letters are kept in one pass over the clause, not piece by piece.
        return F.array_remove(F.split(F.regexp_replace(clause, r"(?U)[^\p{L}\s]+", ""), "(?U)\\s+"), "")

    def with_first(toks: Column) -> Column:
        # The 1-based position of the first negator, 0 if there is none.  Clauses
        # without one are told apart first, as a lambda over all tokens costs much more.
        first = F.array_position(F.transform(toks, lambda t: t.isin(*negators)), True)
        some = F.arrays_overlap(toks, F.array(*map(F.lit, negators)))
        return F.struct(toks.alias("toks"), F.when(some, first).otherwise(0).alias("first"))

    def clause_tokens(info: Column) -> Column:
        marked = F.transform(
            info["toks"],
            lambda t, i: F.when((i >= info["first"]) & ~t.isin(*negators), F.concat(F.lit("not_"), t)).otherwise(t),
        )
        return F.when(info["first"] == 0, info["toks"]).otherwise(marked)

    # Each step has a lambda of its own, as Spark computes what a lambda names twice twice.
    infos = F.transform(F.transform(clauses, clause_words), with_first)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.flatten(F.transform(infos, clause_tokens)))
