"""Error-correcting output codes (Dietterich and Bakiri, 1995) with loss-weighted decoding (Escalera et al., 2010)."""

import numpy as np

# Up to this many classes, use an exhaustive code with one bit per binary split of the classes.
MAX_EXHAUSTIVE_CLASSES = 6


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a +1/-1 codeword per class. Any two differ in more than half their bits, and no bit is constant.

    Larger class counts use the rows of a Hadamard matrix, so the code length grows only linearly.
    """
    class_ids = np.arange(n_classes)[:, None]
    if n_classes <= MAX_EXHAUSTIVE_CLASSES:
        sign_bits = np.arange(1, 2 ** max(n_classes - 1, 0)) >> class_ids & 1
    else:
        sign_bits = (
            np.bitwise_count(
                np.arange(1, 1 << (n_classes - 1).bit_length()) & class_ids
            )
            & 1
        )
    return 1 - 2 * sign_bits.astype(np.int64)


def codeword_distances(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return the distance from each row of classifier margins to each codeword.

    The distance is the sum of per-bit logistic losses, weighted by each classifier's reliability on that class.
    """
    weights = reliability * code.shape[1] / reliability.sum(axis=1, keepdims=True)
    positive_loss = np.logaddexp(0, -margins)
    negative_loss = np.logaddexp(0, margins)
    return (
        positive_loss @ (weights * (code > 0)).T
        + negative_loss @ (weights * (code < 0)).T
    )
