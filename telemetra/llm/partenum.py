"""PartEnum signatures: sets that are similar enough always share one.

For a Jaccard similarity of at least ``percent`` / 100, two sets of sizes a
and b differ in at most (1 - s) / (1 + s) * (a + b) elements. Sizes are cut
into bands whose limits grow by 1 / s, so a similar partner lies in the same
or a neighbouring band; a set therefore takes part in two *instances*, one
per pair of neighbouring bands, each with its own bound k on the difference.

An instance cuts the domain of element hashes into equal first-level
partitions, and each of those into three. At most k elements differ, so some
first-level partition holds at most one of them, and then one of its three
pairs of subpartitions is equal in both sets. Every pair of subpartitions
gives one signature: the hash of the elements that fall into it.

A pair of subpartitions without elements would be shared by unrelated sets
and gives no signature. A few more partitions than needed make up for such
gaps; a set with more gaps than that also emits its smallest elements, of
which similar sets share at least one. So no similar pair is ever missed.
"""

from __future__ import annotations

import numpy as np

from telemetra.llm.words import mixed

_PAIRS = ((0, 1), (1, 2), (0, 2))


def band_limits(percent: int, largest: int) -> np.ndarray:
    """Smallest size of each band: sets more than one band apart are never similar."""
    limits = [1]
    while limits[-1] <= largest:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits, np.int64)


def _tagged(values: np.ndarray, tag: int) -> np.ndarray:
    return mixed(values + np.uint64(tag * 0x9E3779B97F4A7C15 % 2**64))


def _instance(elements: np.ndarray, spread: np.ndarray, band: int, widest: int,
              percent: int) -> list[np.ndarray]:
    """Signatures of one set in instance ``band``.

    The instance finds pairs whose smaller set has at most ``widest`` elements.
    """
    size = len(elements)
    bound = (100 - percent) * (widest + widest * 100 // percent) // (100 + percent)
    parts = bound // 2 + 1
    parts += parts // 50 + (parts > 8)
    # The top 32 bits give the subpartition, so sorted elements are grouped by it.
    cell = ((spread >> np.uint64(32)) * np.uint64(3 * parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sums = np.zeros(3 * parts, np.uint64)
    sums[cell[starts].astype(np.int64)] = np.add.reduceat(_tagged(elements, 1), starts)
    sums = sums.reshape(parts, 3)
    out, gaps = [], np.zeros(parts, bool)
    for k, (i, j) in enumerate(_PAIRS):
        filled = (sums[:, i] != 0) | (sums[:, j] != 0)
        gaps |= ~filled
        where = np.flatnonzero(filled).astype(np.uint64) * np.uint64(3) + np.uint64(k)
        both = sums[filled, i] + sums[filled, j]
        out.append(_tagged(mixed(both) + where, 2 + band))
    if gaps.sum() >= parts - bound // 2:
        prefix = size - -(-size * percent // 100) + 1
        out.append(_tagged(mixed(spread[:prefix]), -2 - band))
    return out


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of one set, given as distinct 64-bit hashes in any order."""
    size = len(elements)
    if not size:
        return np.zeros(0, np.uint64)
    spread = mixed(elements)
    order = np.argsort(spread)
    elements, spread = elements[order], spread[order]
    limits = band_limits(percent, size * 100 // percent + 1)
    band = int(np.searchsorted(limits, size, "right")) - 1
    found = []
    for b in range(max(0, band - 1), band + 1):
        found += _instance(elements, spread, b, int(limits[b + 1]) - 1, percent)
    return np.concatenate(found)
