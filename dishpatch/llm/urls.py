"""URLs judged by host rules and, where none fits, by a weighted vocabulary.

An Aho-Corasick automaton finds all terms in one pass. A hit counts only between characters
that are neither letters nor digits, so `sex` is not found in `essex`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import ahocorasick
from pyspark.sql import DataFrame

from dishpatch.llm.texts import map_texts

#: One of these rejects a URL.
STRICT = ("adult-x", "bestiality", "blackjack", "camgirls", "casino", "casinos", "cialis", "hentai", "jackpot",
          "malware", "milf", "onlyfans", "phishing", "poker", "porn", "porno", "pornhub", "roulette", "sexcam",
          "slots", "spam", "viagra", "warez", "xnxx", "xvideos", "xxx")
#: Several different ones of these reject a URL.
SOFT = ("ads", "adult", "affiliate", "bet", "bets", "betting", "bonus", "cheap", "clicks", "crack", "cracked",
        "dating", "deals", "download", "escort", "free", "hot", "keygen", "loan", "loans", "nude", "pharmacy",
        "pills", "popunder", "sex", "sexy", "track", "tracker", "tracking", "torrent", "win", "winner")
SOFT_HITS = 2

_LOWER = str.maketrans({c: chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


class Vocabulary:
    """Strict and soft terms in one automaton."""

    def __init__(self, strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT):
        self.found = ahocorasick.Automaton()
        self.strict = set(strict)
        for term in self.strict | set(soft):
            self.found.add_word(term, term)
        self.found.make_automaton()

    def hits(self, text: str) -> set[str]:
        """The different terms that stand in the text as words of their own."""
        if not len(self.found):
            return set()
        whole = lambda start, end: not (text[start - 1:start].isalnum() or text[end + 1:end + 2].isalnum())
        return {term for end, term in self.found.iter(text) if whole(end - len(term) + 1, end)}

    def rejects(self, hits: set[str], soft_hits: int = SOFT_HITS) -> bool:
        return not hits.isdisjoint(self.strict) or len(hits) >= soft_hits


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-case host after `://` and the path after it; both empty without `://`."""
    rest = (url or "").partition("://")[2]
    rest = rest[:min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def fitting_rule(rules: dict[str, dict[str, str]], host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule for this host or a domain above it whose path begins this path, and its verdict."""
    labels = host.split(".")
    domains = [".".join(labels[i:]) for i in range(len(labels))]
    fitting = [(domain + start, verdict) for domain in domains
               for start, verdict in rules.get(domain, {}).items() if path.startswith(start)]
    return max(fitting, key=lambda rule: len(rule[0]), default=(None, None))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), vocabulary: tuple = (STRICT, SOFT),
               keep: Sequence[str] = ("page_id",), url: str = "url") -> DataFrame:
    """Per page: the columns to keep, host, path, rule, terms found, verdict (allow or block).

    `rules` are (verdict, domain/path) pairs. A rule holds for its domain and all below it, and
    the longest that fits decides. Without one, the terms of host and path do; query strings
    are not read, as they name where a visitor came from. A null url, or one without `://`, has
    an empty host and path and is allowed. Rows are independent: repeated rows repeat.
    """
    by_domain: dict[str, dict[str, str]] = {}
    for verdict, rule in rules:
        domain, slash, path = rule.partition("/")
        by_domain.setdefault(domain, {})[slash + path] = verdict

    def make():
        terms = Vocabulary(*vocabulary)

        def judge(text):
            host, path = host_and_path(text)
            rule, verdict = fitting_rule(by_domain, host, path)
            hits = terms.hits((host + path).lower())
            return host, path, rule, sorted(hits), verdict or ("block" if terms.rejects(hits) else "allow")

        return lambda texts: [*zip(*map(judge, texts))]

    return map_texts(pages, "host string, path string, rule string, terms array<string>, verdict string",
                     make, keep, url)
