"""A small byte-level convolutional network that scores the quality of whole texts.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Every byte enters as a learned vector plus one flag that says whether the bytes
from here on occurred earlier in the text.  Learned filters slide over each
chunk, the strongest response of each filter stands for the chunk, and the mean
and maximum over all chunks give one probability.

Training runs in numpy on a bounded sample; scoring runs inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.memory import release_memory

CHUNK, STEP = 256, 192   # bytes in a chunk, and from one chunk's start to the next
BLOCK = 4                # bytes a filter moves at a time; a filter sees two blocks
CHANNELS, FILTERS = 8, 24
GRAM = 12                # bytes compared to tell a repeated passage
SCORED_AT_ONCE = 2048    # chunks

Network = dict[str, np.ndarray]


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the next ``GRAM`` bytes occurred earlier in ``data``, else 0."""
    n = len(data) - GRAM + 1
    flags = np.zeros(len(data), np.float32)
    if n <= 0:
        return flags
    view = lambda at: np.ndarray(n, "<u8", data, at, (1,))
    grams = view(0) * np.uint64(0x9E3779B97F4A7C15) ^ view(GRAM - 8) * np.uint64(0xC2B2AE3D27D4EB4F)
    bits = max(10, int(2 * n).bit_length())
    slot = ((grams * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(64 - bits)).astype(np.int64)
    first = np.zeros(1 << bits, np.int64)
    place = np.arange(n)
    first[slot[::-1]] = place[::-1]
    earlier = first[slot]
    flags[:n] = (earlier < place) & (grams[earlier] == grams)
    return flags


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all chunks and their repetition flags, zero-filled at the end."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    count = 1 + max(0, -(-(len(data) - CHUNK) // STEP))
    size = (count - 1) * STEP + CHUNK
    whole, flags = np.zeros(size, np.uint8), np.zeros(size, np.float32)
    whole[:len(data)], flags[:len(data)] = data, repeats(data)
    cut = lambda x: np.lib.stride_tricks.sliding_window_view(x, CHUNK)[::STEP]
    return cut(whole), cut(flags)


def _inputs(net: Network, data: np.ndarray, flags: np.ndarray) -> np.ndarray:
    x = np.empty((*data.shape, CHANNELS), np.float32)
    x[..., :-1] = net["bytes"][data]
    x[..., -1] = flags
    return x.reshape(len(data), CHUNK // BLOCK, BLOCK * CHANNELS)


def _responses(net: Network, x: np.ndarray) -> np.ndarray:
    left, right = net["filters"]
    return (x @ left)[:, :-1] + (x @ right)[:, 1:]


def _probability(net: Network, features: np.ndarray) -> np.ndarray:
    hidden = np.tanh(features @ net["hidden"] + net["hidden_bias"])
    return 1 / (1 + np.exp(-(hidden @ net["out"] + net["out_bias"][0])))


def score(net: Network, texts: list[str | None]) -> np.ndarray:
    """Probability of good quality of each text; an empty text is one blank chunk."""
    features = np.zeros((len(texts), 2 * FILTERS), np.float32)
    for i, text in enumerate(texts):
        data, flags = chunks(text)
        for low in range(0, len(data), SCORED_AT_ONCE):
            part = slice(low, low + SCORED_AT_ONCE)
            top = _responses(net, _inputs(net, data[part], flags[part])).max(1) + net["bias"]
            top = np.maximum(top, 0)
            features[i, :FILTERS] += top.sum(0) / len(data)
            features[i, FILTERS:] = np.maximum(features[i, FILTERS:], top.max(0))
    return _probability(net, features)


def train(texts: list[str], labels: np.ndarray, steps: int = 700, batch: int = 32, rate: float = 4e-3,
          seed: int = 7) -> Network:
    """Fit the network by Adam on cross-entropy; the same input gives the same network.

    Without texts the network knows nothing and gives every text one half.
    """
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    base = np.clip(np.mean(labels) if len(labels) else 0.5, 0.02, 0.98)
    net = {"bytes": normal(0.5, 256, CHANNELS - 1), "filters": normal(0.2, 2, BLOCK * CHANNELS, FILTERS),
           "bias": np.zeros(FILTERS, np.float32), "hidden": normal(0.2, 2 * FILTERS, 16),
           "hidden_bias": np.zeros(16, np.float32), "out": normal(0.2, 16),
           "out_bias": np.array([np.log(base / (1 - base))], np.float32)}
    if not len(texts):
        net["out"][:] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    ready = [chunks(t) for t in texts]
    order = np.zeros(0, int)
    for step in range(1, steps + 1 if len(texts) else 1):
        if len(order) < batch:
            order = np.concatenate([order, rng.permutation(len(texts))])
        rows, order = order[:batch], order[batch:]
        pace = rate * (1 - step / (steps + 1))
        for k, g in _gradients(net, [ready[i] for i in rows], labels[rows]).items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            net[k] -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def _gradients(net: Network, docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Network:
    counts = np.array([len(d) for d, _ in docs])
    starts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    owner = np.repeat(np.arange(len(docs)), counts)
    data = np.concatenate([d for d, _ in docs])
    x = _inputs(net, data, np.concatenate([f for _, f in docs]))
    responses = _responses(net, x)
    where = responses.argmax(1)
    top = np.take_along_axis(responses, where[:, None], 1)[:, 0] + net["bias"]
    live = top > 0
    top = np.where(live, top, 0)
    most = np.maximum.reduceat(top, starts)
    features = np.hstack([np.add.reduceat(top, starts) / counts[:, None], most])
    hidden = np.tanh(features @ net["hidden"] + net["hidden_bias"])
    error = (1 / (1 + np.exp(-(hidden @ net["out"] + net["out_bias"][0]))) - labels).astype(np.float32) / len(docs)

    back = error[:, None] * net["out"] * (1 - hidden ** 2)
    to_features = back @ net["hidden"].T
    to_top = (to_features[:, :FILTERS] / counts[:, None])[owner] + \
        np.where(top == most[owner], to_features[:, FILTERS:][owner], 0)
    to_top = np.where(live, to_top, 0).astype(np.float32)
    # Only the window with the strongest response of a filter carries its gradient.
    each = np.arange(len(data))[:, None]
    seen = np.stack([x[each, where], x[each, where + 1]])
    to_bytes = np.zeros((256, CHANNELS - 1), np.float32)
    by_byte = data.reshape(len(data), -1, BLOCK)
    for side in (0, 1):
        flow = (to_top[:, :, None] * net["filters"][side].T).reshape(len(data), FILTERS, BLOCK, CHANNELS)
        codes = by_byte[each, where + side].ravel()
        for c in range(CHANNELS - 1):
            to_bytes[:, c] += np.bincount(codes, flow[..., c].ravel(), 256).astype(np.float32)
    decay = 1e-3
    return {"bytes": to_bytes, "filters": np.einsum("scfi,cf->sif", seen, to_top) + decay * net["filters"] / 10,
            "bias": to_top.sum(0), "hidden": features.T @ back + decay * net["hidden"],
            "hidden_bias": back.sum(0), "out": hidden.T @ error + decay * net["out"],
            "out_bias": np.array([error.sum()], np.float32)}


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that never serves for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 2000, longest: int = 20_000) -> Network:
    """Train on at most ``rows`` labelled documents of up to ``longest`` characters.

    The sample is drawn by a hash of the document id, so reruns agree.  Held-out
    documents, null labels and documents without id or text take no part; of
    contradicting labels of one document the smaller counts.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").where(F.length("text") <= longest)
              .join(F.broadcast(chosen), "doc_id").toPandas().drop_duplicates("doc_id").sort_values("doc_id"))
    return train(sample["text"].tolist(), sample["quality"].to_numpy(np.float32))


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; null texts score as empty ones.

    All other columns and repeated rows are kept; an existing column of that
    name is replaced.
    """
    @F.arrow_udf("double")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [score(net, texts.slice(low, 256).to_pylist()) for low in range(0, len(texts), 256)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())
        release_memory()

    return docs.withColumn("quality_score", scores(F.col("text").cast("string")))
