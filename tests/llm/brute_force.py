"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (
            new_labels := np.minimum(
                labels, np.where(adjacency, labels, len(labels)).min(axis=1)
            )
        )
    ).any():
        labels = new_labels
    return labels


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    shingles = (
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def hamming_adjacency(fingerprints: Sequence[int], radius: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def remove_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, for each text, the maximal byte spans covered by duplicate windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(encoded, window_hashes):
        duplicate_mask = np.zeros(len(data), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            duplicate_mask[start : start + window] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        results.append(
            (spans, np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


def flag_shared_passages(texts: Sequence[str | None], length: int) -> list[bool]:
    """Return, for each text, whether it shares an n-gram of ``length`` words with another text."""
    tokenized_texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    ngram_sets = [
        set(zip(*(tokens[offset:] for offset in range(length))))
        for tokens in tokenized_texts
    ]
    doc_frequencies = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return [
        any(doc_frequencies[ngram] > 1 for ngram in ngrams) for ngrams in ngram_sets
    ]
