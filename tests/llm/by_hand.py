"""Brute-force reference implementations of the operators in plain Python."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

Texts = dict[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def group_exact_duplicates(texts: Texts) -> dict[int, tuple[int, int]]:
    """Map each document ID to the minimum ID and the size of its exact-duplicate group."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {doc_id: (min(ids), len(ids)) for ids in groups.values() for doc_id in ids}


def remove_repeated_spans(
    texts: Texts, width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Map each document ID to its removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(b"." * len(data))
        for start in range(len(data) - width + 1):
            window = data[start : start + width]
            if window in seen:
                mask[start : start + width] = b"x" * width
            seen.add(window)
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(rb"\.+", mask)
        )
        results[doc_id] = spans, kept_bytes
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def group_near_duplicates(
    texts: Texts, min_percent: int = 85
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: shingles(texts[doc_id]) for doc_id in sorted(texts)}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(ids, 2):
            intersection_sizes[pair] += count
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), count in intersection_sizes.items():
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - count
        if 100 * count >= min_percent * union_size and b not in groups[a]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(group))
        for doc_id, group in groups.items()
    }


def mix_targets(source_sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Return the target word count for each source under the default weights and caps."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    remaining_budget, targets = Fraction(3, 2) * sum(source_sizes.values()), {}
    while True:
        shares = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
