"""The main text of web pages, chosen block by block by a bidirectional LSTM.

A page is read as the sequence of its text blocks. Each block is a vector of the tags and
names around it, its hashed words and its shape; the network reads the sequence in both
directions, so each decision knows the whole page. It is written and trained in numpy, on
made-up pages in many layouts.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import words
from fleetlens.llm.page_blocks import Block, blocks, made_up_page

PATHS, WORDS = 1 << 12, 1 << 12
SIZES = {"path": 16, "word": 4, "shape": 6}
HIDDEN = 16


@dataclass
class Labeller:
    """Weights by name: embeddings of path parts and words, an LSTM for each direction, and the output."""

    w: dict[str, np.ndarray]


def _features(page_blocks: list[list[Block]]) -> dict[str, np.ndarray]:
    """Sparse features of the blocks of some pages, in one row."""
    flat = [b for page in page_blocks for b in page]
    parts: dict[str, int] = {}
    # The innermost parts say most: they count again, each and together.
    path = [[parts.setdefault(p, len(parts)) for p in (*dict.fromkeys(b.path), *(f"/{p}" for p in b.path[-2:]), f">{'>'.join(b.path[-2:])}")] for b in flat]
    hashed = np.concatenate([w.hashes for _, _, w in words.chunks(words.texts_of(pa.array(list(parts), pa.string())), b"")] or [np.zeros(0, np.uint64)])
    which = np.fromiter((p for row in path for p in row), np.int64)
    found = [(first, w) for first, _, w in words.chunks(words.texts_of(pa.array([b.text for b in flat], pa.string())), words.NOT_ALPHANUMERIC)]
    size = np.array([len(b.text) for b in flat], np.float64)
    count = np.concatenate([np.diff(w.first) for _, w in found] or [np.zeros(0)])
    link = np.array([b.linked for b in flat], np.float64)
    signs = np.array([b.text.count(".") + b.text.count(",") for b in flat], np.float64)
    place = np.concatenate([np.linspace(0, 1, len(p)) for p in page_blocks] or [np.zeros(0)])
    return {
        "path": (hashed[which] >> np.uint64(52)).astype(np.int64), "path_of": np.repeat(np.arange(len(flat)), [len(p) for p in path]),
        "word": np.concatenate([(w.hashes >> np.uint64(52)).astype(np.int64) for _, w in found] or [np.zeros(0, np.int64)]),
        "word_of": np.concatenate([w.owners() + first for first, w in found] or [np.zeros(0, np.int64)]), "count": np.maximum(count, 1),
        "shape": np.stack([np.log1p(size) / 5, link / np.maximum(size, 1), np.minimum(signs / np.maximum(count, 1), 1), np.log1p(count) / 4, place, np.ones(len(flat))], 1)}


def _inputs(w: dict[str, np.ndarray], f: dict[str, np.ndarray]) -> np.ndarray:
    n = len(f["shape"])
    path = [np.bincount(f["path_of"], w["path"][:, k][f["path"]], n) for k in range(SIZES["path"])]
    word = [np.bincount(f["word_of"], w["word"][:, k][f["word"]], n) / f["count"] for k in range(SIZES["word"])]
    return np.concatenate([np.stack(path + word, 1), f["shape"]], 1)


def _lstm(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Outputs (time, page, hidden) and what the way back needs."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    out, kept = [], []
    for row in x:
        joined = np.concatenate([row, h, np.ones((len(h), 1))], 1)
        gates = joined @ w
        i, f, o = (1 / (1 + np.exp(-np.clip(gates[:, k * HIDDEN : (k + 1) * HIDDEN], -40, 40))) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, c = c, f * c + i * g
        t = np.tanh(c)
        h = o * t
        out.append(h)
        kept.append((joined, i, f, o, g, before, t))
    return np.stack(out), kept


def _lstm_back(slope: np.ndarray, kept: list, w: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    dw, dx = np.zeros_like(w), []
    dh = dc = np.zeros(slope.shape[1:])
    for d, (joined, i, f, o, g, before, t) in zip(slope[::-1], kept[::-1]):
        dh = dh + d
        dc = dc + dh * o * (1 - t * t)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], 1)
        dw += joined.T @ gates
        back = gates @ w.T
        dx.append(back[:, :size])
        dh, dc = back[:, size : size + HIDDEN], dc * f
    return dw, np.stack(dx[::-1])


def _padded(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of each block forwards, backwards, real) by time and page; padding points at the last row."""
    time = np.arange(lengths.max())[:, None]
    first = np.cumsum(lengths) - lengths
    real = time < lengths
    return np.where(real, first + time, -1), np.where(real, first + lengths - 1 - time, -1), real


def _run(w: dict[str, np.ndarray], x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The logit of each block."""
    there, back, real = _padded(lengths)
    x = np.concatenate([x, np.zeros((1, x.shape[1]))])
    (a, kept_a), (b, kept_b) = _lstm(x[there], w["there"]), _lstm(x[back], w["back"])
    h = np.zeros((len(x), 2 * HIDDEN))
    h[there[real], :HIDDEN], h[back[real], HIDDEN:] = a[real], b[real]
    joined = np.concatenate([h, x], 1)[:-1]
    return joined @ w["out"], (there, back, real, kept_a, kept_b, joined)


def train(pages: int = 3_000, passes: int = 10, batch: int = 100, rate: float = 0.03) -> Labeller:
    random = np.random.default_rng(5)
    made = [made_up_page(random) for _ in range(pages)]
    examples = [(found, truth) for found, truth in ((blocks(page), truth) for page, truth in made) if found and len(found) == len(truth)]
    size = sum(SIZES.values())
    w = {"path": np.zeros((PATHS, SIZES["path"])), "word": np.zeros((WORDS, SIZES["word"])), "out": random.normal(0, 0.1, 2 * HIDDEN + size),
         **{k: random.normal(0, 0.2, (size + HIDDEN + 1, 4 * HIDDEN)) for k in ("there", "back")}}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step, steps = 0, passes * -(-len(examples) // batch)
    batches = [examples[i : i + batch] for i in range(0, len(examples), batch)]
    ready = [(_features([b for b, _ in some]), np.array([len(b) for b, _ in some]), np.concatenate([t for _, t in some])) for some in batches]
    for _ in range(passes):
        for at in random.permutation(len(ready)):
            f, lengths, truth = ready[at]
            x = _inputs(w, f)
            logit, (there, back, real, kept_a, kept_b, joined) = _run(w, x, lengths)
            slope = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - truth) / len(truth)
            on = np.concatenate([np.outer(slope, w["out"]), np.zeros((1, len(w["out"])))])
            g = {"out": joined.T @ slope}
            dx = on[:, 2 * HIDDEN :].copy()
            for name, order, kept, part in (("there", there, kept_a, slice(0, HIDDEN)), ("back", back, kept_b, slice(HIDDEN, 2 * HIDDEN))):
                g[name], by_input = _lstm_back(on[:, part][order], kept, w[name], size)
                dx[order[real]] += by_input[real]
            dx = dx[:-1]
            g["path"] = np.stack([np.bincount(f["path"], dx[:, k][f["path_of"]], PATHS) for k in range(SIZES["path"])], 1)
            g["word"] = np.stack([np.bincount(f["word"], (dx[:, SIZES["path"] + k] / f["count"])[f["word_of"]], WORDS) for k in range(SIZES["word"])], 1)
            step += 1
            for k, (m, v) in moments.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                w[k] -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Labeller(w)


def main_blocks(model: Labeller, pages: list[list[Block]], together: int = 256) -> list[np.ndarray]:
    """For each page, which of its blocks are main text."""
    chosen = [np.zeros(len(p), bool) for p in pages]
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if pages[i]]
    for a in range(0, len(order), together):
        some = order[a : a + together]
        lengths = np.array([len(pages[i]) for i in some])
        logit, _ = _run(model.w, _inputs(model.w, _features([pages[i] for i in some])), lengths)
        for i, part in zip(some, np.split(logit > 0, np.cumsum(lengths)[:-1])):
            chosen[i] = part
    return chosen


def _trained(spark: SparkSession) -> Labeller:
    """A model trained in one task, so that the driver stays free."""
    def run(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train().w)], pa.binary())], names=["weights"])

    return Labeller(pickle.loads(spark.range(1, numPartitions=1).mapInArrow(run, "weights binary").first()["weights"]))


def main_texts(pages: DataFrame, model: Labeller | None = None, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """(id, text) for every page: its main blocks in page order, one to a line.

    Null and empty pages, and pages without main text, have an empty text. Without a
    ``model`` one is trained first, which takes some seconds.
    """
    model = model or _trained(pages.sparkSession)

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                found = [blocks(page or "") for page in part.column(1).to_pylist()]
                texts = ["\n".join(b.text for b, main in zip(page, chosen) if main) for page, chosen in zip(found, main_blocks(model, found))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html")).mapInArrow(
        run, f"id {pages.schema[id_column].dataType.simpleString()}, text string")
