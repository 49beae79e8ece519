"""Brute-force reference implementations of the corpus operators, sharing no code with them."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def grams(words: list[str], length: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(length))))


def shingles(text: str | None, length: int = 5) -> frozenset:
    words = WORD.findall(lower(text))
    return frozenset(grams(words, min(length, len(words))))


def jaccard_join(texts: dict, threshold: str = "0.75", length: int = 5) -> dict:
    """Map each id to its shingle count, connected component (smallest id) and match count."""
    sets = {key: shingles(text, length) for key, text in texts.items()}
    adjacency = defaultdict(set)
    min_similarity = Fraction(threshold)
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= min_similarity * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            adjacency[left].add(right)
            adjacency[right].add(left)
    roots = smallest_reachable(adjacency)
    return {
        key: (len(sets[key]), roots.get(key, key), len(adjacency[key])) for key in sets
    }


def smallest_reachable(adjacency: dict) -> dict:
    roots = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return roots


def repeated_word_positions(words: list[str], length: int) -> set[int]:
    ngrams = grams(words, length)
    counts = Counter(ngrams)
    repeated_starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return {start + offset for start in repeated_starts for offset in range(length)}


def quality_counts(text: str | None) -> dict:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n_repeat_words = len(repeated_word_positions(words, 8))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def phrase_positions(text: str | None, phrases) -> list[tuple[int, str]]:
    words = LICENSE_WORD.findall(lower(text))
    return sorted(
        (start, label)
        for label, phrase in phrases
        for start, ngram in enumerate(grams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def template_matches(text: str | None, templates, threshold: str) -> list[tuple]:
    """Match every text block against every template by bigram containment."""
    words = LICENSE_WORD.findall(lower(text))
    notices = [LICENSE_WORD.findall(lower(notice)) for _, notice in templates]
    bigram_sets = [set(grams(notice, 2)) for notice in notices]
    stride = max(map(len, notices))
    matches = []
    for start in range(0, len(words), stride):
        block = set(grams(words[start : start + 2 * stride + 1], 2))
        for index, bigrams in enumerate(bigram_sets):
            if (overlap := len(block & bigrams)) >= Fraction(threshold) * len(bigrams):
                matches.append(
                    (start, templates[index][0], index, overlap / len(bigrams))
                )
    return sorted(matches)


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if pii_type == "ip":
            octets = [octet.lstrip("0") for octet in value.split(".")]
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        if pii_type == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def water_fill(sizes: dict, weights: dict, budget_fraction: float, epochs: int) -> dict:
    budget, targets = budget_fraction * sum(sizes.values()), {}
    while active := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in active
        )
        capped = [
            source
            for source in active
            if level * weights[source] > epochs * sizes[source]
        ]
        if not capped:
            return targets | {source: level * weights[source] for source in active}
        targets |= {source: epochs * sizes[source] for source in capped}
    return targets


def min_bin_count(sizes: list[int], capacity: int) -> int:
    """Solve bin packing exactly with a bitmask DP of (bin count, last bin's load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        members = [i for i in range(len(sizes)) if subset >> i & 1]
        transitions = [(best[subset ^ 1 << i], sizes[i]) for i in members]
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for (bins, load), size in transitions
            )
        )
    return best[-1][0]


def nearest(vectors: dict, query: int, k: int) -> list[tuple[int, float]]:
    ids = [key for key in vectors if key != query]
    matrix = np.array([vectors[key] for key in ids], float)
    vector = np.array(vectors[query], float)
    scores = (
        (matrix * vector).sum(axis=1)
        / np.linalg.norm(matrix, axis=1)
        / np.linalg.norm(vector)
    )
    return sorted(zip(ids, scores.tolist()), key=lambda pair: (-pair[1], pair[0]))[:k]


def archive_records(pages: dict) -> dict:
    """Map each page id to its payload size, digest, record type and, for revisits, original id."""
    first_seen, records = {}, {}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        original_id = (
            first_seen.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records[page_id] = (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_ref,
        )
    return records


def ngram_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split():
            counts.update(word)
            counts.update(
                "".join(ngram) for n in (2, 3) for ngram in grams(f" {word} ", n)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def out_of_place_distance(
    profile: list[str], reference: list[str], penalty: int
) -> int:
    ranks = {ngram: rank for rank, ngram in enumerate(reference)}
    return sum(
        abs(ranks.get(ngram, rank + penalty) - rank)
        for rank, ngram in enumerate(profile)
    )
