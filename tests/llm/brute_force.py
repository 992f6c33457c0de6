"""Brute-force reference implementations of the operators in plain Python."""

import re
import string
from collections.abc import Mapping, Sequence

import numpy as np
import xxhash

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_ASCII_LOWER))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in components
                    and (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    components[candidate] = root
                    queue.append(candidate)
    return components


def deduplicate_substrings(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated


def min_edit_distance(pattern: Sequence, text: Sequence) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def allocate_targets(
    sizes: Mapping, weights: Mapping, share: float, max_epochs: float
) -> dict:
    """Allocate targets by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (share * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def nearest(
    vectors: Mapping[int, Sequence[float]], query_ids: Sequence[int], k: int
) -> dict[int, list[int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rankings = {
        query_id: ids[np.lexsort([ids, -(matrix * vectors[query_id]).sum(axis=1)])]
        for query_id in query_ids
    }
    return {
        query_id: ranked_ids[ranked_ids != query_id][:k].tolist()
        for query_id, ranked_ids in rankings.items()
    }
