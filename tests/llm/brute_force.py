"""Brute-force reference implementations of near-duplicate and repeated-passage detection."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, groupby


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(
    rows: list[dict], threshold_pct: int = 75
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingles_by_id = {row["doc_id"]: shingle_set(row["text"]) for row in rows}
    neighbours = defaultdict(list)
    for (left_id, left), (right_id, right) in combinations(shingles_by_id.items(), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                neighbours[left_id].append(right_id)
                neighbours[right_id].append(left_id)
    component_ids = {}
    for root in sorted(shingles_by_id):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def expected_passage_removals(
    rows: list[dict], width: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's removed spans and remaining bytes, checking every window against earlier documents."""
    seen_windows, removals = set(), {}
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        text = (row["text"] or "").encode()
        windows = [
            text[start : start + width] for start in range(len(text) - width + 1)
        ]
        removal_mask = bytearray(len(text))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + width] = b"\x01" * width
        seen_windows.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        removals[row["doc_id"]] = ([(run[0], run[-1] + 1) for run in runs], kept_bytes)
    return removals
