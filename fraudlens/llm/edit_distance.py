"""Exact edit distance for approximate substring matching."""


def fewest_edits(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-parallel algorithm, which encodes each column of the distance matrix as bit
    vectors of its positive and negative vertical deltas.
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_neg = match_masks[symbol] | vert_neg
        diag_zero = (
            ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance
