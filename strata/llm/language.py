"""Language identification with a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of a text's bytes; each
keeps its strongest response in the window, and a softmax layer turns those
into languages. The network is trained in numpy on a bounded sample of labelled
texts and then applied to every window of every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import add_from_text

WIDTHS = (2, 3, 4)
FILTERS = 12
WINDOW = 256
UNKNOWN = "und"
# Training sample: at most this many texts of each language, one window of each.
SAMPLE_TEXTS = 1_500
ROUNDS = 12
# Windows that go through the network together.
BATCH = 64

_LETTER = re.compile(r"[^\W\d_]")
# Case and everything in ASCII that is not a letter tell nothing about a language.
_FOLD = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_SPACES = re.compile(rb"  +")


def windows(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` folded bytes.

    The last row is filled by repeating the text's end, so that no row is
    mostly padding.
    """
    data = _SPACES.sub(b" ", text.encode("utf-8", "replace").translate(_FOLD))
    count = -(-len(data) // WINDOW)
    if count == 1:
        data = (data * (WINDOW // len(data) + 1))[:WINDOW]
    else:
        data = data[: (count - 1) * WINDOW] + data[-WINDOW:]
    return np.frombuffer(data, np.uint8).reshape(count, WINDOW)


@dataclass
class Network:
    """Filter weights by width, place and byte, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each window, and its place."""
        best, place = [], []
        for table in self.filters:
            width = len(table)
            reach = data.shape[1] - width + 1
            response = table[0][data[:, :reach]]
            for i in range(1, width):
                response += table[i][data[:, i : i + reach]]
            top = response.argmax(1)
            place.append(top)
            best.append(np.take_along_axis(response, top[:, None], 1)[:, 0])
        return np.concatenate(best, 1), np.concatenate(place, 1)

    @cached_property
    def pairs(self) -> list[list[np.ndarray]]:
        """For each filter width, the summed weights of two bytes at a time.

        The response to a stretch of bytes is a sum over its places, so half as
        many table entries give the same sum.
        """
        tables = []
        for table in self.filters:
            places = [*table, *[np.zeros_like(table[0])] * (len(table) % 2)]
            sums = [a[:, None] + b[None] for a, b in zip(places[::2], places[1::2])]
            tables.append([s.reshape(-1, FILTERS) for s in sums])
        return tables

    def strongest(self, data: np.ndarray) -> np.ndarray:
        """As :meth:`pooled`, without the places."""
        following = np.concatenate([data[:, 1:], data[:, -1:]], 1)
        codes, best = data.astype(np.intp) << 8 | following, []
        for table, sums in zip(self.filters, self.pairs):
            reach = data.shape[1] - len(table) + 1
            response = sums[0].take(codes[:, :reach], 0, mode="clip")
            for i, two in enumerate(sums[1:], 1):
                response += two.take(codes[:, 2 * i : 2 * i + reach], 0, mode="clip")
            while (half := (response.shape[1] + 1) // 2) < response.shape[1]:
                response = np.maximum(response[:, :half], response[:, -half:])
            best.append(response[:, 0])
        return np.concatenate(best, 1)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        """Softmax over the languages."""
        score = np.maximum(pooled, 0) @ self.weights + self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text: the mean chance over all its windows."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if not known or not self.languages:
            return names, scores
        parts = [windows(texts[i]) for i in known]
        data = np.concatenate(parts)
        chances = np.concatenate(
            [self.chances(self.strongest(data[at : at + BATCH])) for at in range(0, len(data), BATCH)]
        )
        starts = np.cumsum([0, *map(len, parts[:-1])])
        means = np.add.reduceat(chances, starts) / np.array([*map(len, parts)])[:, None]
        for i, best, mean in zip(known, means.argmax(1).tolist(), means):
            names[i], scores[i] = self.languages[best], min(1.0, float(mean[best]))
        return names, scores


def train(texts: list[tuple[str, str]], seed: int = 7) -> Network:
    """Fit a network on (text, language) pairs with Adam."""
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    size = FILTERS * len(WIDTHS)
    net = Network(
        languages,
        [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        random.normal(0, 0.1, (size, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    examples = [(w, languages.index(language)) for text, language in texts if _LETTER.search(text) for w in windows(text)[:1]]
    if len(languages) < 2 or not examples:
        return net
    data, wanted = np.stack([w for w, _ in examples]), np.array([y for _, y in examples])
    params = [*net.filters, net.weights, net.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(ROUNDS):
        order = random.permutation(len(data))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            x, y = data[chosen], wanted[chosen]
            pooled, place = net.pooled(x)
            error = net.chances(pooled)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = []
            for k, table in enumerate(net.filters):
                slope, part = np.zeros_like(table), slice(k * FILTERS, (k + 1) * FILTERS)
                rows, columns = np.arange(len(y))[:, None], np.arange(FILTERS)[None]
                for i in range(len(table)):
                    np.add.at(slope[i], (x[rows, place[:, part] + i], columns), back[:, part])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(0)]
            step += 1
            for p, slope, m, v in zip(params, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Network:
    """Train on a bounded sample of the rows that have a text and a language.

    The sample takes about ``SAMPLE_TEXTS`` texts of each language, chosen by
    the hash of the text, and from each a stretch at a place that the hash also
    chooses. Languages are few, so their counts are collected.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return train([])
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(SAMPLE_TEXTS / r["count"])) for r in counts])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    stretch = F.substring("text", F.pmod(draw * 7919, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1, F.lit(2 * WINDOW))
    sample = rows.filter(draw < share * 1_000_003).select("lang", stretch.alias("part"), "text")
    sample = sample.select("lang", "part").limit(2 * SAMPLE_TEXTS * len(counts))
    return train(sorted((r["part"], r["lang"]) for r in sample.collect()))


def identify(df: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``lang_score`` added.

    A null text and one without a letter get ``und`` and score 0, as does every
    text if nothing was learned. Each row is judged on its own and by its whole
    text; all columns stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def build():
        return lambda texts: dict(zip(("lang_pred", "lang_score"), shared.value.predict(texts)))

    return add_from_text(df, text_col, {"lang_pred": "string", "lang_score": "double"}, build)


def held_out(id_column: Column) -> Column:
    """The quarter of ids that is kept from training."""
    return F.pmod(F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
