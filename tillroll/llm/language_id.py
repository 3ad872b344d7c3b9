"""Language identification with a byte convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over a
fixed-length window and classified by a softmax layer. The network is small, trained
with numpy on a bounded sample of labelled texts, and applied to every window of every
text; a document's language is the one with the largest mean log-probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.letter_pairs import LetterPairs

#: Bytes of a window.
WINDOW = 512
#: Windows that pass through the network together.
BATCH = 64
#: Rows classified together.
ROWS = 512
#: Most labelled texts per language that the network is fitted on; the rest only gets predictions.
TRAIN_TEXTS = 300
#: Most characters taken from one of them, from a place that a second hash of its id chooses.
TRAIN_CHARS = 2_000

UNKNOWN = "und"


@dataclass
class ByteConvNet:
    """Weights: byte embeddings, one filter bank per width, and the softmax layer."""

    labels: list[str]
    embed: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], seed: int, widths=(3, 5), size: int = 4, count: int = 16) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(
            labels,
            normal(256, size, scale=0.5),
            {w: normal(w * size, count, scale=(w * size) ** -0.5) for w in widths},
            {w: np.zeros(count, np.float32) for w in widths},
            normal(count * len(widths), len(labels), scale=0.1),
            np.zeros(len(labels), np.float32),
        )

    def _columns(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Each run of ``width`` embedded bytes as one row, over all windows."""
        embedded = self.embed[windows]
        n, length, size = embedded.shape
        row, byte, value = embedded.strides
        shape, steps = (n, length - width + 1, width * size), (row, byte, value)
        return np.lib.stride_tricks.as_strided(embedded, shape, steps).reshape(-1, width * size)

    def _response(self, windows: np.ndarray, width: int) -> np.ndarray:
        return (self._columns(windows, width) @ self.filters[width]).reshape(len(windows), -1, self.filters[width].shape[1])

    def pooled(self, windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each window, and where it is."""
        response = self._response(windows, width)
        at = response.argmax(axis=1)
        return np.take_along_axis(response, at[:, None], axis=1)[:, 0] + self.biases[width], at

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-softmax over the labels for each window of bytes."""
        top = [self._response(windows, w).max(axis=1) + self.biases[w] for w in self.filters]
        scores = np.maximum(np.hstack(top), 0) @ self.dense + self.dense_bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def _parameters(self) -> list[np.ndarray]:
        return [self.embed, *self.filters.values(), *self.biases.values(), self.dense, self.dense_bias]

    def _gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        pools = {w: self.pooled(windows, w) for w in self.filters}
        hidden = np.hstack([top for top, _ in pools.values()])
        active = np.maximum(hidden, 0)
        scores = active @ self.dense + self.dense_bias
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(target)), target] -= 1
        wrong /= len(target)
        back = (wrong @ self.dense.T) * (hidden > 0)
        embed = np.zeros_like(self.embed)
        filters, biases = [], []
        for i, (width, (_, at)) in enumerate(pools.items()):
            count = at.shape[1]
            own = back[:, i * count : (i + 1) * count]
            places = at[:, :, None] + np.arange(width)
            chosen = windows[np.arange(len(windows))[:, None, None], places]  # window, filter, byte of its best run
            runs = self.embed[chosen].reshape(len(windows), count, -1)
            filters.append(np.einsum("nf,nfk->kf", own, runs))
            biases.append(own.sum(axis=0))
            spread = own[:, :, None] * self.filters[width].T[None]
            np.add.at(embed, chosen.reshape(-1), spread.reshape(-1, self.embed.shape[1]))
        return [embed, *filters, *biases, active.T @ wrong, wrong.sum(axis=0)]

    def fit(self, windows: np.ndarray, target: np.ndarray, seed: int, epochs: int = 12, rate: float = 0.01) -> None:
        """Adam over shuffled batches of labelled windows."""
        rng = np.random.default_rng(seed)
        parameters = self._parameters()
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), 64):
                batch = order[start : start + 64]
                step += 1
                for p, m, v, g in zip(parameters, first, second, self._gradients(windows[batch], target[batch]), strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def byte_windows(data: bytes) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``.

    Short texts and last rows are filled by repeating the text's end, so that filling
    shows the network nothing that the text lacks.
    """
    own = np.frombuffer(data, np.uint8)
    rows = -(-len(own) // WINDOW)
    if len(own) >= WINDOW:
        rest = own[-WINDOW:]
        full = own[: (rows - 1) * WINDOW].reshape(-1, WINDOW)
        return np.vstack([full, rest])
    return np.resize(own, (1, WINDOW))


def learnable(docs: DataFrame, per_label: int = TRAIN_TEXTS, chars: int = TRAIN_CHARS) -> DataFrame:
    """A bounded sample ``(label, text)`` of labelled texts, chosen by the hash of their id.

    Rates come from the label counts, so each label keeps about twice ``per_label`` rows
    before the exact cut, however common it is.
    """
    usable = docs.filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # The network has one output per label, so the labels fit the driver and a literal map.
    rows = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    if not rows:
        return usable.select("label", "text").limit(0)
    share = F.create_map(*[F.lit(x) for label, n in sorted(rows.items()) for x in (label, 2.0 * per_label / n)])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    # Drawn texts all have small values of ``draw``, so the place comes from a hash of its own.
    place = F.shiftrightunsigned(F.xxhash64(F.lit("place"), "doc_id"), 11) / float(1 << 53)
    start = (place * F.greatest(F.length("text") - chars, F.lit(0))).cast("int") + 1
    drawn = usable.filter(draw < F.element_at(share, F.col("label"))).select(
        "label", draw.alias("draw"), F.substr("text", start, F.lit(chars)).alias("text")
    )
    first = Window.partitionBy("label").orderBy("draw", "text")
    return drawn.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= per_label).select("label", "text")


def train(sample: pd.DataFrame, seed: int = 7) -> ByteConvNet | None:
    """Fit the network on ``(label, text)`` rows; None if there are none."""
    if sample.empty:
        return None
    sample = sample.sort_values(["label", "text"])
    labels = sorted(sample["label"].unique())
    windows = [byte_windows(text.encode()) for text in sample["text"]]
    target = np.repeat(np.searchsorted(labels, sample["label"]), [len(w) for w in windows])
    net = ByteConvNet.fresh(labels, seed)
    net.fit(np.vstack(windows), target, seed)
    return net


def _predict(net: ByteConvNet, texts: list[bytes]) -> tuple[list[str], list[float]]:
    """Language and score per text; windows of many texts share a batch."""
    sums = np.zeros((len(texts), len(net.labels)))
    counts = np.zeros(len(texts))
    waiting: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def flush() -> None:
        rows, own = np.vstack(waiting), np.concatenate(owners)
        for start in range(0, len(rows), BATCH):
            np.add.at(sums, own[start : start + BATCH], net.log_probabilities(rows[start : start + BATCH]))
        waiting.clear()
        owners.clear()

    held = 0
    for i, data in enumerate(texts):
        rows = byte_windows(data)
        counts[i] = len(rows)
        waiting.append(rows)
        owners.append(np.full(len(rows), i))
        held += len(rows)
        if held >= 8 * BATCH:
            flush()
            held = 0
    if waiting:
        flush()
    mean = np.exp(sums / counts[:, None])
    mean /= mean.sum(axis=1, keepdims=True)
    return [net.labels[i] for i in mean.argmax(axis=1)], mean.max(axis=1).tolist()


def predict_languages(
    texts: DataFrame, net: ByteConvNet | None, text_col: str = "text", keep_text: bool = False, known: LetterPairs | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows; ``und`` with score 0 where there is no letter.

    With ``known``, texts in none of its languages get ``und`` and score 0 too.
    The text itself is only handed on if ``keep_text`` is set.
    """
    kept = [f for f in texts.schema.fields if keep_text or f.name != text_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", lang_pred string, score double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i : i + ROWS] for whole in batches for i in range(0, len(whole), ROWS)):
            out = batch[[f.name for f in kept]]
            readable = batch["has_letter"].to_numpy(bool) & (net is not None)
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known is not None:
                readable[readable] = [known.covers(t.encode()) for t in batch.loc[readable, text_col]]
            if readable.any():
                lang[readable], score[readable] = _predict(net, [t.encode() for t in batch.loc[readable, text_col]])
            yield out.assign(lang_pred=lang, score=score)

    letters: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return texts.withColumn("has_letter", letters).mapInPandas(run, schema)


def identify_languages(docs: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Predict the language of every whole text: ``(doc_id, lang_pred, score)``.

    The network learns from the rows where ``may_learn`` holds and the label is not NULL,
    at most ``TRAIN_TEXTS`` per label. NULL texts and texts without a letter get ``und`` and
    score 0, as does everything if no row can be learned from.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"), may_learn.alias("learn")
    )
    net = train(learnable(rows.filter("learn")).toPandas())
    return predict_languages(rows.select("doc_id", "text"), net)
