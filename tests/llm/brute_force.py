"""Brute-force reference implementations of the operators."""

import re
from itertools import combinations

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def allocate_word_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        over_cap = [
            name
            for name in uncapped_weights
            if targets[name] > max_copies * sizes[name]
        ]
        if not over_cap:
            return capped | targets
        capped |= {name: max_copies * sizes[name] for name in over_cap}


def simhash(text, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def remove_repeated_spans(texts, window_size: int) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text, in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(b"." * len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        deduplicated = b"".join(
            data[slice(*match.span())] for match in re.finditer(rb"\.+", mask)
        )
        results.append((deduplicated, len(re.findall(b"x+", mask))))
    return results


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1]))
            % 10
            == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
