"""A small neural network that predicts a masked token from its left and right context.

Tokens map to the cells of a square grid, as in Li et al., "LightRNN" (2016). The network predicts the row
of the masked token and then its column, so two small softmaxes replace one over the whole grid.
The hidden units use ReLU, which is cheaper than tanh and, as it does not saturate, learns more in one epoch.
"""

import math

import numpy as np

from tillworks.llm.arrays import sum_runs

GRID_SIZE = 64
NUM_CELLS = GRID_SIZE * GRID_SIZE
# Pads both ends of every document. Used as context, but never as a prediction target.
PADDING_CELL = NUM_CELLS
# Number of context tokens on each side of the target.
CONTEXT_RADIUS = 2
EMBEDDING_DIM = 16
HIDDEN_DIM = 32

LAYER_SHAPES = {
    "embeddings": (NUM_CELLS + 1, EMBEDDING_DIM),
    "context": (2 * CONTEXT_RADIUS * EMBEDDING_DIM, HIDDEN_DIM),
    "row_weights": (HIDDEN_DIM, GRID_SIZE),
    "row_bias": (GRID_SIZE,),
    "row_embeddings": (GRID_SIZE, HIDDEN_DIM),
    "column_weights": (HIDDEN_DIM, GRID_SIZE),
    "column_bias": (GRID_SIZE, GRID_SIZE),
}
NUM_WEIGHTS = sum(map(math.prod, LAYER_SHAPES.values()))
CONTEXT_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]

BATCH_TOKENS = 1024
LEARNING_RATE = 0.01
MIN_SECOND_MOMENT = 1e-4
MAX_LOGIT = 60


def unpack_weights(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Split a flat weight vector into reshaped views, keyed by layer name."""
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in LAYER_SHAPES.values()])[:-1]
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(LAYER_SHAPES.items(), parts)
    }


def initial_weights(cell_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return weights that predict the unigram distribution of the cells, regardless of context."""
    weights = np.zeros(NUM_WEIGHTS, np.float32)
    rng = np.random.default_rng(seed)
    layers = unpack_weights(weights)
    grid_counts = cell_counts.reshape(GRID_SIZE, GRID_SIZE)
    for name in ("embeddings", "context", "row_embeddings"):
        layers[name][:] = rng.normal(0, 0.1, LAYER_SHAPES[name])
    layers["row_bias"][:] = np.log(grid_counts.sum(axis=1) / grid_counts.sum())
    layers["column_bias"][:] = np.log(
        grid_counts / grid_counts.sum(axis=1, keepdims=True)
    )
    return weights


class Batch:
    """The forward pass over a sequence of cells. The first and last ``CONTEXT_RADIUS`` cells are context only."""

    def __init__(self, layers: dict[str, np.ndarray], cells: np.ndarray):
        self._net, self._cells = layers, cells
        targets = cells[CONTEXT_RADIUS:-CONTEXT_RADIUS]
        self._real = targets != PADDING_CELL
        self._rows = targets // GRID_SIZE & (GRID_SIZE - 1)
        columns = targets & (GRID_SIZE - 1)

        embedded = layers["embeddings"].take(cells, axis=0)
        self._window = np.concatenate(
            [embedded[offset : offset + len(targets)] for offset in CONTEXT_OFFSETS],
            axis=1,
        )
        context = self._window @ layers["context"]
        self._row_state = context.clip(0, np.inf)
        self._column_state = (
            context + layers["row_embeddings"].take(self._rows, axis=0)
        ).clip(0, np.inf)
        row_logits = self._row_state @ layers["row_weights"]
        column_logits = self._column_state @ layers["column_weights"]
        self._row = _Softmax(row_logits, layers["row_bias"], self._rows)
        self._column = _Softmax(
            column_logits, layers["column_bias"].take(self._rows, axis=0), columns
        )

    def log_probabilities(self) -> np.ndarray:
        return np.where(
            self._real,
            self._row.log_probabilities() + self._column.log_probabilities(),
            0,
        )

    def backpropagate(self) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return per-layer gradients of the summed negative log-likelihood. Mutates the batch, so call only once.

        The embedding gradient is sparse: it has rows only for the cells in the batch, whose ids are also returned.
        """
        layers, num_targets = self._net, len(self._rows)
        row_error = self._row.errors(self._real)
        column_error = self._column.errors(self._real)
        row_order = self._rows.astype(np.uint8).argsort(kind="stable")
        row_counts = np.bincount(self._rows, minlength=GRID_SIZE)

        column_input_grad = (
            column_error @ layers["column_weights"].T * (self._column_state > 0)
        )
        context_grad = (
            row_error @ layers["row_weights"].T * (self._row_state > 0)
            + column_input_grad
        )
        embedded_grad = np.zeros((len(self._cells), EMBEDDING_DIM), np.float32)
        for offset_weights, offset in zip(
            layers["context"].reshape(-1, EMBEDDING_DIM, HIDDEN_DIM), CONTEXT_OFFSETS
        ):
            embedded_grad[offset : offset + num_targets] += (
                context_grad @ offset_weights.T
            )
        is_present = np.bincount(self._cells) > 0
        flat_indices = (np.cumsum(is_present) - 1)[
            self._cells, None
        ] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        gradients = {
            "embeddings": np.bincount(flat_indices.ravel(), embedded_grad.ravel())
            .astype(np.float32)
            .reshape(-1, EMBEDDING_DIM),
            "context": self._window.T @ context_grad,
            "row_weights": self._row_state.T @ row_error,
            "row_bias": np.ones(num_targets, np.float32) @ row_error,
            "row_embeddings": sum_runs(
                column_input_grad.take(row_order, axis=0), row_counts
            ),
            "column_weights": self._column_state.T @ column_error,
            "column_bias": sum_runs(column_error.take(row_order, axis=0), row_counts),
        }
        return gradients, np.flatnonzero(is_present)


class _Softmax:
    """In-place softmax that overwrites the logits. Subtracts the max only if a float32 sum could overflow or underflow."""

    def __init__(self, logits: np.ndarray, bias: np.ndarray, targets: np.ndarray):
        logits += bias
        if max(logits.max(), -logits.min()) > MAX_LOGIT:
            logits -= logits.max(axis=1, keepdims=True)
        self._at = np.arange(len(targets)) * GRID_SIZE + targets
        self._target_logits = logits.take(self._at)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(GRID_SIZE, np.float32)

    def log_probabilities(self) -> np.ndarray:
        return self._target_logits - np.log(self._totals)

    def errors(self, mask: np.ndarray) -> np.ndarray:
        """Return the probabilities minus the one-hot targets, with zeros in rows where ``mask`` is false."""
        self._odds.ravel()[self._at] -= self._totals
        self._odds *= (mask / self._totals)[:, None]
        return self._odds


def _split_batches(cells: np.ndarray) -> list[np.ndarray]:
    return [
        cells[start : start + BATCH_TOKENS + 2 * CONTEXT_RADIUS]
        for start in range(0, len(cells) - 2 * CONTEXT_RADIUS, BATCH_TOKENS)
    ]


def log_probabilities(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return log P(cell | context) at each position of a sequence with ``CONTEXT_RADIUS`` padding cells at both ends."""
    layers = unpack_weights(weights)
    padding = np.zeros(CONTEXT_RADIUS)
    return np.concatenate(
        [
            padding,
            *(
                Batch(layers, batch).log_probabilities()
                for batch in _split_batches(cells)
            ),
            padding,
        ]
    )


def train(weights: np.ndarray, cells: np.ndarray, seed: int) -> np.ndarray:
    """Return the weights after one RMSProp epoch over a padded sequence, with shuffled batches and learning rate decay.

    Each cell's embedding shares one step size across its dimensions and is updated only when the cell is in the batch.
    """
    weights = weights.copy()
    layers = unpack_weights(weights)
    batches = _split_batches(cells)
    second_moments = unpack_weights(np.zeros(NUM_WEIGHTS, np.float32)) | {
        "embeddings": np.zeros(NUM_CELLS + 1, np.float32)
    }
    for step, batch_index in enumerate(
        np.random.default_rng(seed).permutation(len(batches))
    ):
        gradients, cell_ids = Batch(layers, batches[batch_index]).backpropagate()
        learning_rate = LEARNING_RATE * (1 - step / len(batches))
        averaging_steps = min(step + 1, 100)
        embedding_grad = gradients.pop("embeddings")
        mean_squares = np.zeros(NUM_CELLS + 1, np.float32)
        mean_squares[cell_ids] = (
            np.einsum("ij,ij->i", embedding_grad, embedding_grad) / EMBEDDING_DIM
        )
        second_moments["embeddings"] += (
            mean_squares + MIN_SECOND_MOMENT - second_moments["embeddings"]
        ) / averaging_steps
        updates = (
            embedding_grad
            * (learning_rate / np.sqrt(second_moments["embeddings"][cell_ids]))[:, None]
        )
        layers["embeddings"][cell_ids] = (
            layers["embeddings"].take(cell_ids, axis=0) - updates
        )
        for name, gradient in gradients.items():
            second_moments[name] += (
                gradient**2 + MIN_SECOND_MOMENT - second_moments[name]
            ) / averaging_steps
            layers[name] -= learning_rate * gradient / np.sqrt(second_moments[name])
    return weights
