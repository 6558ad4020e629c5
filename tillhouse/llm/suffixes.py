"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from tillhouse.llm.batches import find_run_starts


def sort_suffixes(
    grams: np.ndarray, q: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes into buckets that share a prefix of ``depth`` symbols.

    ``grams[i]`` encodes the ``q`` symbols starting at position ``i`` and determines the initial
    bucket. Each suffix has a pointer to its bucket. A bucket whose suffixes share ``prefix_len``
    symbols is refined by sorting on the pointers ``prefix_len`` positions later, without rereading
    the text. The updated pointers are the next round's sort keys, so ``prefix_len`` doubles each
    round. Singleton buckets are skipped in later rounds.

    Returns the suffix array and the start index of each bucket.
    """
    size = len(grams)
    suffixes = np.arange(size)
    pointers = np.zeros(size + depth, np.int64)
    active_indices = np.arange(size)
    keys = grams
    prefix_len = q
    while len(active_indices):
        order = np.argsort(keys)
        active_suffixes = suffixes[active_indices] = suffixes[active_indices[order]]
        starts = find_run_starts(keys[order])
        sizes = np.diff(starts, append=len(active_indices))
        # Pointers are 1-based because 0 marks the end of the text.
        pointers[active_suffixes] = np.repeat(active_indices[starts] + 1, sizes)
        if prefix_len >= depth:
            break
        is_tied = np.repeat(sizes > 1, sizes)
        active_indices = active_indices[is_tied]
        active_suffixes = active_suffixes[is_tied]
        offset = min(prefix_len, depth - prefix_len)
        keys = pointers[active_suffixes] << 32 | pointers[active_suffixes + offset]
        prefix_len += offset
    return suffixes, find_run_starts(pointers[suffixes])
