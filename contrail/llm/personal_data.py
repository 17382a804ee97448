"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Exact rules find the usual spellings. A character-level tagger, trained on labelled spans, adds
spellings that they miss, such as ``jo (at) mail (dot) com`` or a phone number without
its ``+``. It reads overlapping windows. Where two overlap, their scores are blended, the nearer
middle counting more, and the best sequence of tags is then found once over all windows in a row.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice
from random import Random
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import char_tagger

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset(ascii_letters + digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
RULES = {
    # A match that could start within a run of digits would have started with the run.
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

WINDOW, STRIDE = 128, 64
WINDOWS_AT_ONCE = 1024
SPELLED_AT, SPELLED_DOT = r"(?:@|[\[({]at[\])}]| at )", r"(?:\.|[\[({]dot[\])}]| dot )"
SPELLED_EMAIL = re.compile(rf"(?i)[\w.%+-]+ ?{SPELLED_AT} ?[\w-]+(?: ?{SPELLED_DOT} ?[\w-]+)+")
# Every span that can pass its kind's check holds a digit or an address's at and dot; windows far from any are skipped.
SIGN = re.compile(rf"(?i)[0-9@]|{SPELLED_AT}(?= ?[\w-]+ ?{SPELLED_DOT} ?[\w-])")

Span = tuple[str, int, int]


def luhn(number: str) -> bool:
    doubled = (int(d) * 2 for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def holds(kind: str, part: str) -> bool:
    """Whether the numbers in a span allow its kind."""
    numbers = re.findall("[0-9]+", part)
    size = sum(map(len, numbers))
    if kind == "ip":
        return len(numbers) == 4 and all(int(n.lstrip("0")[:4] or 0) <= 255 for n in numbers)
    if kind == "card":
        return 13 <= size <= 19 and luhn("".join(numbers))
    return kind == "email" or 9 <= size <= 15


def rule_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the exact rules find, by kind and then start."""
    spans, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for kind, rule in RULES.items():
        spans += [(kind, *m.span()) for m in rule.finditer(text) if holds(kind, m[0])]
    return spans


def _made_up(kind: str, random: Random) -> str:
    """An invented item of a kind in one of its spellings; ``other`` gives numbers that are no personal data."""
    number = lambda n: "".join(random.choices(digits, k=n))
    name = lambda: "".join(random.choices(ascii_lowercase, k=random.randint(2, 9)))
    if kind == "email":
        at, dot = random.choice((("@", "."), (" @ ", "."), (" at ", " dot "), ("[at]", "[dot]"), (" (at) ", " (dot) "),
                                 ("(at)", "."), (" [at] ", "."), (" AT ", " DOT "), (" {at} ", " {dot} ")))
        return f"{name()}{random.choice(('', number(2), '.' + name()))}{at}{name()}{dot}{random.choice(('com', 'org', 'net', 'de', 'fr'))}"
    if kind == "ip":
        return random.choice((".", "[.]", " . ", "(.)", ".")).join(str(random.randint(0, 255)) for _ in range(4))
    if kind == "card":
        return random.choice((" ", "-", ".", "", "/")).join(number(4) for _ in range(4))
    if kind == "phone":
        return random.choice(("+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "001 {} {} {}", "+49 {} {}{}", "0{} / {} {}")).format(
            number(3), number(3), number(4))
    return random.choice(("20{a}-0{b}-1{b}", "1{b}.0{b}.20{a}", "{a}:{a}:{a}", "{b},{c}.00", "v{b}.{a}.{b}", "{c}{c}", "{c}{a}-{c}",
                          "{b}.{c}", "{c}{c}{c}{b}", "{c}-{c}", "{c}/{a}", "{a}%", "{b}{c}a{c}f{a}")).format(a=number(2), b=number(1), c=number(3))


def labelled_examples(texts: list[str], n: int = 8000, width: int = 72, seed: int = 42) -> list[tuple[str, list[Span]]]:
    """Pieces of ``texts`` with their spans labelled: half as they are, by the exact rules, half with invented items put in."""
    random, found = Random(seed), []
    texts = [t for t in texts if t.strip()] or ["."]
    signs = [(t, m.start()) for t in texts for m in islice(re.finditer("[0-9@]", t), 0, 400, 20)]
    for k in range(n):
        if signs and k % 3 == 0:
            text, at = random.choice(signs)
            start = max(0, at - random.randrange(width))
            # Card-like numbers count as cards for the tagger; their check digit is tested afterwards.
            spans = rule_spans(text) + [("card", *m.span()) for m in RULES["card"].finditer(text) if 13 <= sum(c in digits for c in m[0]) <= 19]
            found.append((text[start:start + width], [(kind, a - start, b - start) for kind, a, b in spans if b > start and a < start + width]))
            continue
        text = random.choice(texts)
        start = random.randrange(len(text))
        around = re.sub("[0-9@]", "", text[start:start + width])
        cut, kind = random.randrange(len(around) + 1), random.choice((*KINDS, "other"))
        item = _made_up(kind, random)
        before = around[:cut] + " "
        skip = max(0, len(before) + len(item) - width + random.randrange(width // 4))
        piece = f"{before}{item}{random.choice((' ', '. ', ', ', chr(10)))}{around[cut:]}"[skip:skip + width]
        found.append((piece, [(kind, len(before) - skip, len(before) + len(item) - skip)] if kind in KINDS else []))
    return found


def fit(examples: list[tuple[str, list[Span]]], **training) -> char_tagger.Tagger:
    """Trains the tagger on labelled pieces of text."""
    windows = np.full((len(examples), max(len(text) for text, _ in examples)), char_tagger.PADDING)
    tags = np.zeros_like(windows)
    for k, (text, spans) in enumerate(examples):
        windows[k, : len(text)] = char_tagger.char_ids(text)
        for kind, start, end in spans:
            tags[k, max(0, start):max(0, end)] = KINDS.index(kind) + 1
    return char_tagger.train(windows, tags, len(KINDS) + 1, **training)


def _windows(text: str) -> list[int]:
    """Starts of the windows that lie on a sign or next to it."""
    near = {m.start() // STRIDE for m in SIGN.finditer(text)}
    return sorted({k for n in near for k in range(n - 2, n + 2) if -1 <= k and k * STRIDE < len(text)})


def tagged_spans(texts: list[str], model: char_tagger.Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each whole text and that pass their kind's check."""
    places = [(i, k) for i, text in enumerate(texts) for k in _windows(text)]
    found: list[list[Span]] = [[] for _ in texts]
    first = 0
    while first < len(places):
        end = min(first + WINDOWS_AT_ONCE, len(places))
        while end < len(places) and places[end][0] == places[end - 1][0]:
            end += 1
        tags: dict[int, np.ndarray] = {}
        for (i, k), block in _tagged_blocks(texts, places[first:end], model):
            if i not in tags:
                tags[i] = np.zeros(len(texts[i]) + 3 * STRIDE, np.int8)
            tags[i][(k + 1) * STRIDE:(k + 2) * STRIDE] = block  # the text starts one block into its tags
        for i, found_tags in tags.items():
            found[i] = _spans(texts[i], found_tags[STRIDE:STRIDE + len(texts[i])])
        first = end
    return found


def _tagged_blocks(texts: list[str], places: list[tuple[int, int]], model: char_tagger.Tagger) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Tags of each block of ``STRIDE`` characters under the windows at ``places`` (text, block), decoded row by row of windows."""
    halves = np.empty((len(places), 2, STRIDE, len(model.bias)), np.float32)
    for first in range(0, len(places), WINDOWS_AT_ONCE):
        some = places[first:first + WINDOWS_AT_ONCE]
        windows = np.full((len(some), WINDOW), char_tagger.PADDING)
        for row, (i, k) in zip(windows, some):
            part = texts[i][max(0, k * STRIDE):k * STRIDE + WINDOW]
            row[max(0, -k * STRIDE):][: len(part)] = char_tagger.char_ids(part)
        halves[first:first + len(some)] = model.scores(windows).reshape(len(some), 2, STRIDE, -1)
    opens = np.array([n == 0 or places[n - 1] != (i, k - 1) for n, (i, k) in enumerate(places)])
    at = np.arange(len(places)) + np.cumsum(opens) - 1  # each row of windows has one block more than windows
    blocks = np.empty((at[-1] + 2, *halves.shape[2:]), np.float32)
    blocks[at + 1] = halves[:, 1]
    nearer = (np.arange(STRIDE, dtype=np.float32)[:, None] + 0.5) / STRIDE
    blocks[at] = np.where(opens[:, None, None], halves[:, 0], nearer * halves[:, 0] + (1 - nearer) * np.roll(halves[:, 1], 1, 0))
    starts = np.zeros(len(blocks), bool)
    starts[at[opens]] = True
    covered: list[tuple[int, int]] = [(0, 0)] * len(blocks)
    for b, (i, k) in zip(at.tolist(), places):
        covered[b:b + 2] = (i, k), (i, k + 1)
    yield from zip(covered, model.best_path(blocks, starts))


def _spans(text: str, tags: np.ndarray) -> list[Span]:
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    spans = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = text[start:end]
        start, part = start + len(part) - len(part.lstrip(" \n.,;:-/)]")), part.strip(" \n.,;:-/)]")
        kind = KINDS[tags[start] - 1] if part and tags[start] else None
        if kind == "email" and not SPELLED_EMAIL.fullmatch(part) or kind == "phone" and part.isdigit():
            continue
        whole = not (text[start - 1:start].isalnum() or text[start + len(part):start + len(part) + 1].isalnum())
        if kind and whole and holds(kind, part):
            spans.append((kind, start, start + len(part)))
    return spans


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of the ``others``."""
    others = sorted(others, key=lambda s: s[1])
    starts, reach = [s[1] for s in others], list(accumulate((s[2] for s in others), max, initial=0))
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[1]]


def find_personal_data(docs: DataFrame, model: char_tagger.Tagger, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """``docs`` with the personal data of each whole text: an array of (kind, start, end, by_rule).

    Positions count code points, ends are exclusive, and spans are ordered by
    kind (email, ip, card, phone) and start. The tagger's spans are added where
    they touch none of the rules'. Null and empty texts have none. A column of
    ``docs`` named like ``spans_col`` is replaced.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, by_rule: boolean>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = [text or "" for text in texts]
            rows = []
            for exact, tagged in zip(map(rule_spans, texts), tagged_spans(texts, model)):
                spans = [(*s, True) for s in exact]
                spans += [(*s, False) for s in apart(tagged, exact)]
                rows.append([dict(zip(("kind", "start", "end", "by_rule"), s))
                             for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))])
            yield pd.Series(rows, dtype=object)

    return docs.withColumn(spans_col, found(text_col))
