"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over the byte embeddings of a fixed-length window, then
max-pooled and fed to a softmax. Each text is split into as many windows as needed, and its
probabilities are averaged across them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import Ragged, ragged_ranges
from tallystar.llm.batches import Columns, with_computed_columns
from tallystar.llm.sampling import SampleBounds, draw_stratified_sample
from tallystar.llm.words import lower_ascii

UNDETERMINED = "und"

_PADDING = 256
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class NetworkShape:
    """Window size in bytes, embedding dimension, filter widths and number of filters per width."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. Filters share the `kernels` matrix; `taps` masks each one to its width."""

    languages: np.ndarray
    shape: NetworkShape
    taps: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def untrained(
        languages: np.ndarray, shape: NetworkShape, seed: int
    ) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        fan_in = np.repeat(shape.widths, shape.filters) * shape.embedding
        taps = (np.arange(fan_in.max())[:, None] < fan_in).astype(np.float32)
        weights = {
            "embedding": rng.normal(size=(_PADDING + 1, shape.embedding)),
            "kernels": rng.normal(size=taps.shape) * taps / np.sqrt(fan_in),
            "kernel_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), len(languages))) / len(fan_in),
            "output_bias": np.zeros(len(languages)),
        }
        float32_weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        return ByteNetwork(languages, shape, taps, float32_weights)

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the input bytes for the widest filter, indexed by (position, window, tap).

        Filters overlap into the next window, so byte sequences that span a boundary are not lost.
        """
        max_width = max(self.shape.widths)
        indices = np.arange(self.shape.window + max_width - 1)[:, None] + starts
        symbols = np.where(
            indices < ends, data.take(indices, mode="clip"), np.intp(_PADDING)
        )
        return sliding_window_view(symbols, max_width, axis=0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._forward(windows)[-1]

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the mean cross-entropy gradients, backpropagated only through each filter's max."""
        patches, activations, pooled, error = self._forward(windows)
        batch_indices = np.arange(len(targets))
        error[batch_indices, targets] -= 1
        error /= len(targets)
        grad_pooled = error @ self.weights["output"].T * (pooled > 0)
        max_indices = activations.argmax(axis=0), batch_indices[:, None]
        grad_patches = grad_pooled[:, :, None] * self.weights["kernels"].T
        grad_embedding = np.zeros_like(self.weights["embedding"])
        np.add.at(
            grad_embedding,
            windows[max_indices].ravel(),
            grad_patches.reshape(-1, self.shape.embedding),
        )
        return {
            "embedding": grad_embedding,
            "kernels": np.einsum("wfi,wf->if", patches[max_indices], grad_pooled)
            * self.taps,
            "kernel_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ error,
            "output_bias": error.sum(axis=0),
        }

    def predict(self, text: pa.Array) -> Columns:
        """Return the most likely language of each text and its probability."""
        data = lower_ascii(Ragged.from_bytes(text))
        is_classifiable = _has_letter(text) & bool(len(self.languages))
        window_counts = -(-data.lengths() // self.shape.window) * is_classifiable
        window_indices = ragged_ranges(np.zeros_like(window_counts), window_counts)
        rows = window_indices.owners()
        starts = data.offsets[rows] + window_indices.values * self.shape.window
        ends = data.offsets[rows + 1]
        window_weights = (
            np.minimum(ends - starts, self.shape.window) / data.lengths()[rows]
        )
        scores = np.zeros((len(data), 1 + len(self.languages)))
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probs = self.probabilities(
                self.windows(data.values, starts[batch], ends[batch])
            )
            np.add.at(scores[:, 1:], rows[batch], probs * window_weights[batch, None])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return {"lang_pred": predictions, "score": scores.max(axis=1).clip(0, 1)}

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        n_positions, n_windows, _ = windows.shape
        patches = (
            self.weights["embedding"]
            .take(windows, axis=0)
            .reshape(n_positions * n_windows, -1)
        )
        activations = (patches @ self.weights["kernels"]).reshape(
            n_positions, n_windows, -1
        )
        pooled = np.maximum(activations.max(axis=0) + self.weights["kernel_bias"], 0)
        logits = pooled @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return (
            patches.reshape(n_positions, n_windows, -1),
            activations,
            pooled,
            probabilities,
        )


def train_language_network(
    docs: DataFrame,
    bounds: SampleBounds = SampleBounds(documents=4_000, text_bytes=16 << 20),
    shape: NetworkShape = NetworkShape(),
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the `text` and `lang` columns of a sample of `docs` limited by `bounds`.

    Rows with no id, no language or no letters are ignored. If no rows remain, the returned network
    has no languages.
    """
    sample = draw_stratified_sample(docs, docs, "lang", bounds)
    is_valid = _has_letter(sample.texts)
    return fit_network(
        sample.texts.filter(is_valid), sample.labels[is_valid], shape, steps, seed
    )


def fit_network(
    texts: pa.Array, labels: np.ndarray, shape: NetworkShape, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on random windows, truncating some to mimic the last window of a text."""
    languages, targets = np.unique(labels, return_inverse=True)
    network = ByteNetwork.untrained(languages, shape, seed)
    data = lower_ascii(Ragged.from_bytes(texts))
    rng = np.random.default_rng(seed)
    first_moment = {
        name: np.zeros_like(values) for name, values in network.weights.items()
    }
    second_moment = {
        name: np.zeros_like(values) for name, values in network.weights.items()
    }
    for step in range(1, steps + 1) if len(data) else ():
        rows = rng.integers(len(data), size=_WINDOWS_PER_BATCH)
        text_lengths = data.lengths()[rows]
        crop_lengths = np.minimum(
            rng.integers(8, 2 * shape.window, len(rows)), text_lengths
        )
        starts = data.offsets[rows] + rng.integers(text_lengths - crop_lengths + 1)
        windows = network.windows(data.values, starts, starts + crop_lengths)
        lr = 0.02 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in network.gradients(windows, targets[rows]).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            network.weights[name] -= (
                lr * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `lang_pred` and its probability `score`, replacing any columns with those names.

    Each row is classified independently from its full `text`. Texts that are null or contain no
    letters get `und` with a score of 0, as do all texts if the network has no languages. Ties go to
    the first language by name.
    """
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, network.predict, schema, F.make_valid_utf8("text")
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
