"""URL filter: host and path rules, then a weighted vocabulary.

One Aho-Corasick pass over the URL finds all terms at once. A term counts only
where no letter or digit touches it, so ``ads`` is not found in ``loads``. One
strict term blocks a page, and so do several different soft ones.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Terms that are enough to block a page: English, then German, French, Spanish, Italian and Portuguese.
STRICT_TERMS = (
    "adult", "casino", "casinos", "escort", "escorts", "hentai", "malware", "phishing", "pills", "porn", "porno", "spam", "viagra", "warez", "xxx",
    "erotik", "kasino", "pornos", "escorte", "escortes", "pornographie", "pornografia", "putas", "escorta", "erotismo", "acompanhantes",
)
#: Terms that block a page together with another one, in the same languages.
SOFT_TERMS = (
    "ad", "ads", "affiliate", "bet", "bets", "bonus", "cheap", "click", "coupon", "crack", "credit", "dating", "deal", "deals", "discount",
    "download", "farm", "free", "gambling", "loan", "loans", "lottery", "nude", "poker", "popup", "promo", "slots", "torrent", "track", "tracker", "win",
    "billig", "gewinnen", "gewinnspiel", "gutschein", "kostenlos", "kredit", "nackt", "rabatt", "wetten",
    "gagner", "gratuit", "gratuite", "loterie", "rabais", "rencontres", "telecharger",
    "apuestas", "barato", "citas", "descuento", "ganar", "gratis", "loteria", "ofertas", "prestamos",
    "incontri", "prestito", "scommesse", "sconto", "vincere",
    "apostas", "desconto", "emprestimo", "ganhar",
)


class Rule(NamedTuple):
    """A verdict for URLs of ``host`` and its subdomains whose path starts
    with ``path`` (which begins with a slash)."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


class UrlJudge:
    """Applies rules and vocabulary to URLs."""

    def __init__(self, rules: Sequence[Rule], strict: Collection[str], soft: Collection[str], min_soft: int = 2) -> None:
        self.min_soft, self.rules = min_soft, {}
        for r in sorted(rules, key=lambda r: (len(r.path), r.verdict), reverse=True):
            self.rules.setdefault(r.host.lower(), []).append(r)
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (2, strict)):
            for t in terms:
                if t:
                    self.terms.add_word(t.lower(), (t.lower(), weight))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of equally long ones that of the longer host."""
        best = None
        while host:
            found = next((r for r in self.rules.get(host, ()) if path.startswith(r.path)), None)
            if found and (not best or len(found.host + found.path) > len(best.host + best.path)):
                best = found
            host = host.partition(".")[2]
        return best

    def hits(self, url: str | None) -> tuple[int, int]:
        """The numbers of different strict and soft terms in a URL."""
        text, found = (url or "").lower(), set()
        for end, (term, weight) in self.terms.iter(text) if len(self.terms) else ():
            start = end - len(term) + 1
            if not text[end + 1:end + 2].isalnum() and not text[max(start - 1, 0):start].isalnum():
                found.add((term, weight))
        return sum(w == 2 for _, w in found), sum(w == 1 for _, w in found)

    def judge(self, url: str | None) -> tuple:
        host, path = split_url(url)
        rule, (strict, soft) = self.rule(host, path), self.hits(url)
        blocked = strict > 0 or soft >= self.min_soft
        verdict = rule.verdict if rule else "block" if blocked else "allow"
        return host, path, rule and rule.host + rule.path, verdict, strict, soft


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = (), strict: Collection[str] = STRICT_TERMS,
                soft: Collection[str] = SOFT_TERMS, min_soft: int = 2, url: str = "url", key: str = "page_id") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or
    ``block``) and the numbers of different ``strict_terms`` and ``soft_terms``
    for every row of ``pages``.

    The longest fitting rule decides; without one the vocabulary does. A null
    or odd URL without ``://`` has empty host and path, so no rule fits; a null
    one is allowed. Each row is judged on its own, so repeated rows, an empty
    table and further columns need no care.
    """
    rules, strict, soft = tuple(rules), tuple(strict), tuple(soft)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, strict, soft, min_soft).judge
        for b in batches:
            found = list(zip(*map(judge, b.column(1).to_pylist()))) or [[]] * 6
            types = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, found, types)], names)

    kind = dict(pages.dtypes)[key]
    names = ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
    return pages.select(key, url).mapInArrow(
        run, f"page_id {kind}, host string, path string, rule string, verdict string, strict_terms int, soft_terms int")
