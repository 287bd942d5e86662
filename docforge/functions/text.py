"""Text cleaning as Spark column expressions.

The cleaner has four steps, each a built-in expression that stays inside whole-stage
codegen:

1. ``tokenize``          lower-case, then keep maximal runs of ASCII word characters
2. ``remove_stopwords``  drop English stop words, keeping order and repeats
3. ``drop_short_tokens`` keep tokens of at least two characters
4. ``join_tokens``       the search document: final tokens joined by single spaces

The column names of the flows keep their historical meaning: ``tokens_clean`` is the
output of step 2 and ``tokens`` the (cleaner) output of step 3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII word characters.  Every other character, accented letters
# included, separates tokens (the same as splitting on Java's ASCII ``\W``).
ASCII_WORD = "[a-z0-9_]+"

# Maximal runs of Unicode letters, combining marks, digits and underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"

# Spark ML's default English stop list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in its own order.  Words with an apostrophe can never match an ASCII token.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't "
    "didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()

def empty_tokens() -> Column:
    """An empty array of strings."""
    return F.array().cast("array<string>")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: str | Column, pattern: str = ASCII_WORD) -> Column:
    """Lower-cased word tokens in text order, repeats kept; null text gives null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def tokenize_unicode(text: str | Column) -> Column:
    """Like ``tokenize`` but keeps accented and non-Latin letters inside words."""
    return tokenize(text, UNICODE_WORD)


def remove_stopwords(tokens: str | Column, words: list[str] | tuple[str, ...] = STOP_WORDS) -> Column:
    """Drop stop words (compared lower-cased), keeping order and repeats; null stays null."""
    stop = list(words)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def drop_short_tokens(tokens: str | Column, min_len: int = 2) -> Column:
    """Keep tokens with at least ``min_len`` characters; a null array gives ``[]``."""
    return F.coalesce(F.filter(_col(tokens), lambda t: F.length(t) >= min_len), empty_tokens())


def join_tokens(tokens: str | Column) -> Column:
    """The search document: tokens joined by single spaces; ``[]`` and null give ``''``."""
    return F.concat_ws(" ", _col(tokens))


def compose(*cols: str | Column) -> Column:
    """Join text fields with one space, skipping nulls; all null gives ``''``."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def clean_columns(
    text: str | Column,
    pattern: str = ASCII_WORD,
    stop_words: list[str] | tuple[str, ...] = STOP_WORDS,
    min_len: int = 2,
) -> dict[str, Column]:
    """The three cleaner outputs for one text column, as named expressions."""
    tokens_clean = remove_stopwords(tokenize(text, pattern), stop_words)
    tokens = drop_short_tokens(tokens_clean, min_len)
    return {"tokens_clean": tokens_clean, "tokens": tokens, "document": join_tokens(tokens)}


def clean_text(df, text_col: str, out_text_col: str | None = None, **options):
    """Add ``tokens_clean``, ``tokens`` and the cleaned document to ``df``.

    ``tokens_clean`` is computed once and reused, so the tokenizer runs once per row.
    The document replaces ``out_text_col`` (by default the text column itself).
    """
    out_text_col = out_text_col or text_col
    pattern = options.get("pattern", ASCII_WORD)
    stop = options.get("stop_words", STOP_WORDS)
    min_len = options.get("min_len", 2)
    step = df.withColumn("tokens_clean", remove_stopwords(tokenize(text_col, pattern), stop))
    step = step.withColumn("tokens", drop_short_tokens("tokens_clean", min_len))
    return step.withColumn(out_text_col, join_tokens("tokens"))


def clean_sql(expr: str) -> dict[str, str]:
    """The cleaner as DuckDB SQL expressions over ``expr`` (reference queries in tests)."""
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
    # Unicode lower-casing turns U+0130 into "i" plus a combining dot; DuckDB's lower()
    # gives a bare "i", so the dotted form is spelled out first.
    lowered = f"lower(replace({expr}, chr(304), 'i' || chr(775)))"
    words = f"regexp_extract_all({lowered}, '{ASCII_WORD}')"
    tokens_clean = f"list_filter({words}, lambda x: NOT list_contains([{stop}], x))"
    tokens = f"coalesce(list_filter({tokens_clean}, lambda x: length(x) >= 2), []::VARCHAR[])"
    return {"tokens_clean": tokens_clean, "tokens": tokens, "document": f"array_to_string({tokens}, ' ')"}
