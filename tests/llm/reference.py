"""Plain-Python definitions of what the operators return, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

KINDS = ("email", "ip", "card", "phone")
PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_entities(text: str | None) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(part) <= 255 for part in match[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def benchmark_matches(texts: list[str | None], items: list[tuple[str, str | None]]) -> list[tuple]:
    windows = defaultdict(set)
    for item, text in items:
        found = alphanumeric_words(text)
        size = min(13, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[at: at + size])].add(item)
    result = []
    for text in texts:
        found, hit, matched = alphanumeric_words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(found) - size + 1):
                if (window := tuple(found[at: at + size])) in windows:
                    hit.update(range(at, at + size))
                    matched |= windows[window]
        result.append((len(found), len(hit), sorted(matched)))
    return result


def text_measures(text: str | None) -> tuple[int, ...]:
    found = words(text)
    runs = defaultdict(list)
    for at in range(len(found) - 4):
        runs[tuple(found[at: at + 5])].append(at)
    repeated = {at + k for places in runs.values() if len(places) > 1 for at in places for k in range(5)}
    lines = Counter(line for line in (text or "").split("\n") if words(line))
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(repeated))


def near_duplicate_groups(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """``(id, set size, smallest linked id, number of linked rows)`` per row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = words(lower(text))
        sets.append({tuple(found[at: at + 5]) for at in range(max(1, len(found) - 4))} if found else set())
    group, links = list(range(len(rows))), Counter()
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 75 * len(one | other):
                links.update([a, b])
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(row[0] for row, h in zip(rows, group, strict=True) if g == h) for g in set(group)}
    return [(row[0], len(found), smallest[g], links[at])
            for at, (row, found, g) in enumerate(zip(rows, sets, group, strict=True))]


def without_repeats(rows: list[tuple[int, str | None]], window: int = 13) -> list[tuple]:
    """``(id, words, removed words, digest of the rest)`` per row."""
    first = {}
    found = [(doc, words(text)) for doc, text in rows]
    for doc, text in found:
        for at in range(len(text) - window + 1):
            run = tuple(text[at: at + window])
            first[run] = min(first.get(run, doc), doc)
    result = []
    for doc, text in found:
        removed = {at + k for at in range(len(text) - window + 1) if first[tuple(text[at: at + window])] < doc
                   for k in range(window)}
        kept = [word for at, word in enumerate(text) if at not in removed]
        result.append((doc, len(text), len(removed), sha256(" ".join(kept))))
    return result


def trigram_scores(rows: list[tuple[str | None, bool]]) -> list[tuple[int, int, float, float]]:
    """Tokens, known tokens, frequency score and modified Kneser-Ney score of each ``(text, is training)``."""
    texts = [[*words(lower(text)), None] for text, _ in rows]
    trained = [text for text, (_, train) in zip(texts, rows, strict=True) if train]
    triples = Counter(triple for text in trained for triple in zip(["", *text], text, text[1:], strict=False))
    pairs = Counter(("", text[0]) for text in trained) + Counter((v, w) for _, v, w in triples)
    before, count = Counter(w for _, w in pairs), Counter(w for text in trained for w in text)
    after = defaultdict(list)
    for (*context, _), n in [*triples.items(), *pairs.items()]:
        after[tuple(context)].append(n)

    def taken(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        if not all(n):
            return lambda c: (0, 0.5, 1, 1.5)[min(c, 3)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]
        return lambda c: off[min(c, 3)]

    off, *longer = taken(before.values()), (pairs, taken(pairs.values())), (triples, taken(triples.values()))
    total, known = sum(count.values()), len(count)
    spare = sum(map(off, before.values())) / (known + 1)

    def probability(*run):
        if not known:
            return 1
        p = (before[run[-1]] - off(before[run[-1]]) + spare) / len(pairs)
        for size, (counts, less) in zip(range(2, len(run) + 1), longer, strict=False):
            gram = run[-size:]
            if follow := after.get(gram[:-1]):
                p = (counts[gram] - less(counts[gram]) + sum(map(less, follow)) * p) / sum(follow)
        return p

    return [(len(text), sum(count[w] > 0 for w in text),
             sum(math.log10((count[w] + 0.5) / (total + 0.5 * (known + 1))) for w in text),
             math.log10(probability("", text[0])) + sum(
                 math.log10(probability(*run)) for run in zip(["", *text], text, text[1:], strict=False)))
            for text in texts]
