"""BagMinHash signatures (Ertl, 2018) for bags of shingles, and the exact similarity they estimate.

The weighted Jaccard similarity of two bags is the sum of per-shingle minimum counts divided by the sum of
maximum counts. Two signatures match in any given slot with exactly that probability.
"""

import numpy as np

from bidlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_length_encode,
    mix64,
    concat_ranges,
)
from bidlens.llm.shingles import SHINGLE_BITS, Bags

_COLUMNS_PER_PRODUCT = 4096


def signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute one signature per bag, holding the minimum arrival time in each of ``num_slots`` slots.

    Weights are discretized into unit levels. Each level of each shingle is a Poisson process of rate 1,
    identical across bags, whose points are assigned to random slots. A bag includes the levels up to its
    count for that shingle.

    Levels are generated hierarchically, so a count of n needs log n processes. Level 1, level 2,
    levels 3 to 4, 5 to 8 and so on each form one process with their combined rate, and a point's level
    is chosen by bisecting that range with one random bit per split. A process stops once it passes the
    maximum time in its bag's signature, since it can no longer update any slot.
    """
    tier_counts = np.frexp(bags.weights - 1)[1] + 1
    tier = concat_ranges(0, tier_counts).astype(np.uint64)
    tier_offset = np.uint64(1) << tier >> 1
    tier_size = np.maximum(tier_offset, 1)
    residual_weight = (
        np.repeat(bags.weights, tier_counts).astype(np.uint64) - tier_offset
    )
    seed = mix64(np.repeat(bags.shingles, tier_counts) | tier << SHINGLE_BITS)
    bag_index = np.repeat(bags.bag_index, tier_counts)
    last_time = np.zeros(len(seed))

    min_times = np.full((len(bags.sizes), num_slots), np.inf)
    num_draws = 0
    while seed.size:
        # Small bags need many points from each process, so draw the points in increasingly large batches.
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64
        )[:, None]
        num_draws += len(draw_indices)
        random_bits = mix64(seed + draw_indices * GOLDEN_RATIO_64)
        times = (
            last_time
            - np.cumsum(
                np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40), axis=0
            )
            / tier_size
        )
        slots = bag_index * num_slots + (
            (random_bits & 0xFFFFFF) * num_slots >> 24
        ).view(np.int64)
        last_time = times[-1].copy()

        partial_tiers = np.flatnonzero(residual_weight < tier_size)
        level = mix64(random_bits[:, partial_tiers]) & (tier_size[partial_tiers] - 1)
        times[:, partial_tiers] = np.where(
            level < residual_weight[partial_tiers], times[:, partial_tiers], np.inf
        )
        np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())

        active = np.flatnonzero(last_time < min_times.max(axis=1)[bag_index])
        seed = seed[active]
        tier_size = tier_size[active]
        residual_weight = residual_weight[active]
        bag_index = bag_index[active]
        last_time = last_time[active]

    # The last bit of a logarithm can vary between CPUs; casting to float32 hides the difference.
    return min_times.astype(np.float32).view(np.uint32)


def pairwise_weighted_jaccard(bags: Bags) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarities for a bounded number of non-empty bags.

    Numbering each shingle's occurrences turns the bags into sets, whose intersection sizes are a matrix product.
    """
    occurrence_keys = (
        np.repeat(bags.shingles, bags.weights)
        + concat_ranges(0, bags.weights).view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(occurrence_keys)
    bag_counts = run_length_encode(occurrence_keys[order])[1]
    row_indices = np.repeat(bags.bag_index, bags.weights)[order][
        np.repeat(bag_counts > 1, bag_counts)
    ]
    bag_counts = bag_counts[bag_counts > 1]
    offsets = lengths_to_offsets(bag_counts)

    intersection_sizes = np.zeros((len(bags.sizes), len(bags.sizes)))
    for start in range(0, len(bag_counts), _COLUMNS_PER_PRODUCT):
        chunk = bag_counts[start : start + _COLUMNS_PER_PRODUCT]
        incidence = np.zeros((len(bags.sizes), len(chunk)), np.float32)
        incidence[
            row_indices[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, bags.sizes)
    return intersection_sizes / (bags.sizes[:, None] + bags.sizes - intersection_sizes)
