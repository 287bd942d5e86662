"""URL filter: rules for hosts and paths, and a weighted vocabulary for all other URLs.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a URL.  A term
counts only where no letter stands beside it.  One strict term rejects a URL, and so do
several distinct soft ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.sources.tables import table


class Rule(NamedTuple):
    """Holds for a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


class Vocabulary(NamedTuple):
    """Terms that reject a URL alone, and terms of which ``soft_limit`` distinct ones do."""

    strict: tuple[str, ...]
    soft: tuple[str, ...]
    soft_limit: int = 2


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

#: Terms of adult, gambling, pharmacy and spam sites in several languages.  Strict ones have no other
#: use in a URL; the soft ones also stand in those of ordinary sites, advice pages among them.
VOCABULARY = Vocabulary(
    strict=tuple("""
        porn porno pornos pornhub pornografia pornographie xxx hentai nsfw camgirls camgirl milf blowjob gangbang sexcam sexcams
        sexshop escorts casino casinos kasino jackpot sportsbook viagra cialis levitra kamagra tramadol warez keygen
    """.split()),
    soft=tuple("""
        ads adult adults banner bet bets betting blackjack bonus cheap clickbait coupon crack cracked dating deals escort free
        gambling girls hot loan loans lottery malware naked nude payday pharmacy phishing pills poker popup prize promo replica
        roulette sex sexy singles slots spam torrent torrents track tracker tracking win winner
        apuestas barato chicas desnudas gratis tragamonedas apostas gratuito nudes
        gluecksspiel kostenlos nackt pillen wetten gratuit nue pilules rencontre
        gratuita scommesse nuda incontri pillole besplatno stavki znakomstva
    """.split()),
)


def compile_terms(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in vocabulary.soft:
        found.add_word(term, (term, False))
    for term in vocabulary.strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def unwanted(url: str | None, terms: ahocorasick.Automaton, soft_limit: int) -> bool:
    """Whether the terms of a URL reject it; null and empty URLs hold none."""
    text, soft = (url or "").lower(), set()
    if not text:
        return False
    for end, (term, strict) in terms.iter(text):
        start = end - len(term) + 1
        if text[start - 1 : start].isalpha() or text[end + 1 : end + 2].isalpha():
            continue
        if strict:
            return True
        soft.add(term)
    return len(soft) >= soft_limit


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)) for r in by_length]
    made = [F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")) for r in by_length]
    return reduce(lambda otherwise, x: F.when(x[0], x[1]).otherwise(otherwise), reversed(list(zip(fits, made))),
                  F.lit(None).cast("struct<rule: string, verdict: string>"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, vocabulary: Vocabulary = VOCABULARY) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to rows with a ``url``.

    Columns of these names that the rows already have are replaced.  A null URL, or one
    without ``://``, has an empty host and path; no rule fits it, and its terms decide.
    """
    @F.pandas_udf("boolean")
    def rejected(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = compile_terms(vocabulary)
        for urls in batches:
            yield pd.Series([unwanted(u, terms, vocabulary.soft_limit) for u in urls], dtype="bool")

    url = F.col("url")
    fitted = fitting_rule(host_of(url), path_of(url), rules)
    by_terms = F.when(rejected(url), "block").otherwise("allow")
    return pages.withColumns({"host": host_of(url), "path": path_of(url), "rule": fitted["rule"],
                              "verdict": F.coalesce(fitted["verdict"], by_terms)})


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every page, the host and path of its URL, the rule that fits and the verdict."""
    return judge_urls(table(spark, base_dir, "pages").select("page_id", "url")).drop("url")
