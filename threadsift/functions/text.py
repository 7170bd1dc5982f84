"""Column expressions for the comment cleaner and its n-grams.

Every function takes and returns a ``Column`` built only from Spark SQL
built-ins, so the whole cleaner runs inside the JVM.  The steps are meant to be
applied one projection at a time (see ``threadsift.operators.cleaning``): several
steps read their input more than once, and nesting them into one expression
would copy the earlier steps into the plan many times over.

Two modes exist.  The default mode treats Unicode letters, marks and digits as
word characters and builds every n-gram whole.  ``compat=True`` reproduces the
legacy token rules, kept so that existing feature tables can be rebuilt: only ``a-z`` and ``0-9`` are
word characters, the last trigram of each phrase loses the last character of
its middle word, and empty n-gram groups add empty-string tokens.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters, as a Java regex character-class body.  Java tests listed ASCII characters with
# one look-up, but ranges one by one, which is several times slower.
WORD_CHARS_DEFAULT = r"\p{L}\p{M}\p{N}"
WORD_CHARS_COMPAT = string.ascii_letters + string.digits

# Characters that step 3 turns into spaces: ( ) [ ] { } " and the curly double quotes.
BRACKETS_AND_QUOTES = "()[]{}\"“”"

# Python's whitespace set (str.split / str.isspace), as a Java regex class:
# tab, LF, VT, FF, CR, U+001C..U+001F, U+0085 and every Unicode separator (Z*).
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+"

# Marks that end a phrase; they survive symbol removal and split phrases.
PHRASE_MARKS = ".!?,;:"

# Characters step 5 never moves, even when followed by a space: * + | ^ $ \
UNMOVED_MARKS = r"*+|^$\\"


def word_chars(compat: bool = False) -> str:
    return WORD_CHARS_COMPAT if compat else WORD_CHARS_DEFAULT


def flatten_lines(text: Column) -> Column:
    """Step 1: every line feed and tab becomes one space."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))


def strip_urls(text: Column) -> Column:
    """Step 2: delete from each lowercase ``http`` through the next space (or the end), in one pass."""
    return F.regexp_replace(text, F.lit("http[^ ]* ?"), F.lit(""))


def strip_brackets_quotes(text: Column) -> Column:
    """Step 3: brackets and double quotes become spaces; the length is unchanged."""
    return F.translate(text, BRACKETS_AND_QUOTES, " " * len(BRACKETS_AND_QUOTES))


def normalize_space_case(text: Column) -> Column:
    """Step 4: collapse whitespace runs to one space, trim, lowercase."""
    return F.lower(F.trim(F.regexp_replace(text, F.lit(WHITESPACE_RUN), F.lit(" "))))


def _marks_before_space(text: Column, excluded: str) -> Column:
    """Distinct characters outside ``excluded`` that are directly followed by a space somewhere."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"([^{excluded}]) "), F.lit(1)))


def _marks_after_space(text: Column, excluded: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f" ([^{excluded}])"), F.lit(1)))


def separate_marks(text: Column, compat: bool = False) -> Column:
    """Step 5a: put a space before every occurrence of each mark seen before a space.

    The marks are collected over the whole text, so one ``dogs' `` moves every
    apostrophe in the comment.  ``.`` and ``?`` get a space on both sides.
    The replacements touch disjoint characters and only insert spaces, so
    their order does not matter.
    """
    marks = _marks_before_space(text, f"{word_chars(compat)} {UNMOVED_MARKS}")
    return F.aggregate(
        marks,
        text,
        lambda acc, c: F.replace(
            acc, c, F.when(c.isin(".", "?"), F.concat(F.lit(" "), c, F.lit(" "))).otherwise(F.concat(F.lit(" "), c))
        ),
    )


def detach_final_mark(text: Column, compat: bool = False) -> Column:
    """Step 5b: a final character that is neither a word character nor a space gets a space before it."""
    last = F.regexp_replace(F.right(text, F.lit(1)), F.lit(f"([^{word_chars(compat)} ])"), F.lit(" $1"))
    return F.concat(F.left(text, F.length(text) - 1), last)


def _delete_chars(text: Column, chars: Column) -> Column:
    # Few texts have more than two or three such characters; translate() looks up every character of a text.
    return F.aggregate(chars, text, lambda acc, c: F.replace(acc, c, F.lit("")))


def strip_symbols_before_space(text: Column, compat: bool = False) -> Column:
    """Step 6a: delete every occurrence of each symbol that is somewhere followed by a space."""
    return _delete_chars(text, _marks_before_space(text, f"{word_chars(compat)} {PHRASE_MARKS}"))


def strip_symbols_after_space(text: Column, compat: bool = False) -> Column:
    """Step 6b: then the same for symbols that are somewhere preceded by a space."""
    return _delete_chars(text, _marks_after_space(text, f"{word_chars(compat)} {PHRASE_MARKS}"))


def squeeze_spaces(text: Column) -> Column:
    """Runs of spaces become one space, then trim: the cleaner's parsed text."""
    return F.trim(F.regexp_replace(text, F.lit(" +"), F.lit(" ")))


def split_phrases(text: Column) -> Column:
    """Step 7: cut at every phrase mark, even inside a word; each phrase is its non-empty words.

    A text with k phrase marks gives k + 1 phrases, empty ones included.
    """
    pieces = F.split(text, f"[{PHRASE_MARKS}]", -1)
    return F.transform(pieces, lambda piece: F.filter(F.split(piece, " ", -1), lambda w: w != F.lit("")))


def unigrams(phrases: Column) -> Column:
    """All words of all phrases, in text order; empty for a null text."""
    return F.coalesce(F.flatten(phrases), F.array().cast("array<string>"))


def _join_words(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.concat(x, F.lit("_"), y))


def ngrams(phrases: Column, n: int, compat: bool = False) -> Column:
    """Adjacent n-word runs within each phrase, joined with ``_``; empty for a null text.

    A phrase of k words gives max(k - n + 1, 0) n-grams.  They are built by
    zipping the phrase with itself shifted by one word (and two for trigrams).
    Under ``compat`` the last trigram of each phrase drops the last character
    of its middle word, as the legacy tokens do.
    """

    def per_phrase(words: Column) -> Column:
        count = F.greatest(F.size(words) - n + 1, F.lit(0))
        if compat and n == 3:

            def gram(first: Column, i: Column) -> Column:
                middle = words[i + 1]
                last_in_phrase = i == F.size(words) - 3
                middle = F.when(last_in_phrase, F.left(middle, F.length(middle) - 1)).otherwise(middle)
                return F.concat_ws("_", first, middle, words[i + 2])

            return F.transform(F.slice(words, 1, count), gram)
        grams = F.slice(words, 1, count)
        for shift in range(1, n):
            grams = _join_words(grams, F.slice(words, shift + 1, count))
        return grams

    return F.coalesce(F.flatten(F.transform(phrases, per_phrase)), F.array().cast("array<string>"))


def combine_ngrams(uni: Column, bi: Column, tri: Column) -> Column:
    """Default token bag: unigrams, then bigrams, then trigrams."""
    return F.concat(uni, bi, tri)


def combine_ngrams_compat(uni: Column, bi: Column, tri: Column, text: Column) -> Column:
    """The legacy token bag: the three groups as if joined with spaces and split on single spaces.

    Each empty group therefore adds one empty-string token.  A null text gives an empty bag.
    """
    groups = [F.when(F.size(group) == 0, F.array(F.lit(""))).otherwise(group) for group in (uni, bi, tri)]
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(F.concat(*groups))
