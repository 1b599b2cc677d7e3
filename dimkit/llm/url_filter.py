"""URL filter: host rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A
term counts only between boundaries (no letter or digit on either side), so
``essex`` holds no ``sex``. One strict term rejects a URL, and so do several
distinct soft terms, each harmless alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.names import free_name

#: Terms that reject a URL alone.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Terms that reject a URL when SOFT_LIMIT distinct ones meet.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deals", "farm", "free", "jackpot", "keygen",
              "loan", "loans", "nude", "pills", "poker", "promo", "slots", "torrent", "track", "tracker", "win", "winner")
SOFT_LIMIT = 2

#: Verdicts by host and path prefix.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path (without query and fragment); both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class UrlJudge:
    """Rules by host and the automaton over both vocabularies."""

    def __init__(self, rules: Mapping[str, str], strict: Iterable[str], soft: Iterable[str], soft_limit: int):
        self.soft_limit = soft_limit
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, verdict))
        for paths in self.by_host.values():
            paths.sort(key=lambda x: -len(x[0]))
        self.terms = ahocorasick.Automaton()
        for term in soft:
            self.terms.add_word(term.translate(_LOWER), (term.translate(_LOWER), False))
        for term in strict:
            self.terms.add_word(term.translate(_LOWER), (term.translate(_LOWER), True))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule whose host is ``host`` or a parent and whose path begins ``path``."""
        best: tuple[str | None, str | None] = (None, None)
        at = 0
        while at >= 0 and host:
            name = host[at:]
            for prefix, verdict in self.by_host.get(name, ()):
                if path.startswith(prefix) and len(name) + len(prefix) > len(best[0] or ""):
                    best = (name + prefix, verdict)
            at = host.find(".", at) + 1 or -1
        return best

    def terms_in(self, url: str) -> tuple[int, int]:
        """Numbers of distinct strict and soft terms that stand between boundaries."""
        strict, soft = set(), set()
        text = url.translate(_LOWER)
        if len(self.terms):
            for end, (term, is_strict) in self.terms.iter(text):
                start = end - len(term) + 1
                if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
                    (strict if is_strict else soft).add(term)
        return len(strict), len(soft)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, int, int]:
        host, path = host_and_path(url)
        rule, verdict = self.rule(host, path)
        strict, soft = self.terms_in(url or "")
        if verdict is None:
            verdict = "block" if strict or soft >= self.soft_limit else "allow"
        return host, path, rule, verdict, strict, soft


def filter_urls(pages: DataFrame, url: str = "url", rules: Mapping[str, str] = SITE_RULES, strict: Iterable[str] = STRICT_TERMS,
                soft: Iterable[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``pages`` with a struct ``judged``: host, path, rule, verdict and the
    numbers of distinct strict and soft terms.

    A rule decides before the vocabulary does. URLs that are null, empty or
    lack ``://`` have an empty host and path and fit no rule; a null URL is
    allowed. Repeated rows are judged alike. Other columns pass through; if one is
    named ``judged``, the result is ``judged_``.
    """
    config = (dict(rules), tuple(strict), tuple(soft), soft_limit)

    @F.pandas_udf("host string, path string, rule string, verdict string, strict_terms int, soft_terms int")
    def judged(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = UrlJudge(*config)
        names = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
        for batch in urls:
            yield pd.DataFrame([judge.judge(u) for u in batch], columns=names)

    return pages.withColumn(free_name(pages, "judged"), judged(F.col(url)))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "judged.*")
