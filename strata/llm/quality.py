"""Document quality by co-training on two views of each document.

One classifier sees the text (which words and marks occur, and its shape), the
other only the metadata (language, source, size). Each round, both label
unlabelled documents, and what one is confident about becomes training data of
the other. In the end each view is calibrated on labelled documents that
neither was trained on, and the calibrated views are combined into one score.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches

# Documents in the bounded training sample, labelled and unlabelled.
LABELLED, UNLABELLED = 6_000, 4_000
# Words and marks whose occurrence the text view looks at.
TERMS = 300
ROUNDS = 4
# Probability from which a pseudo-label is passed on, and how many a round per class.
CONFIDENT, EXCHANGED = 0.97, 300
SOURCES = 32

_TERM = re.compile(r"\w+|[^\w\s]+")


def terms(text: str | None) -> list[str]:
    """Lower-case words and runs of punctuation."""
    return _TERM.findall((text or "").lower())


def shape(text: str | None, found: list[str], distinct: int) -> list[float]:
    """Figures about the text as a whole, all between 0 and about 1."""
    text, n = text or "", max(1, len(found))
    letters = max(1, len(text))
    return [
        distinct / n,
        min(1.0, distinct / np.sqrt(n) / 20),
        sum(map(str.isupper, text)) / letters,
        min(1.0, letters / n / 10),
        min(1.0, text.count("\n") * 50 / letters),
        float(not found),
    ]


def metadata(lang: str | None, source: str | None, size: int | None) -> list[float]:
    """The metadata view: language and source as buckets, and the size."""
    row = [0.0] * (2 * SOURCES + 2)
    row[zlib.crc32((lang or "").encode()) % SOURCES] = 1.0
    row[SOURCES + zlib.crc32((source or "").encode()) % SOURCES] = 1.0
    row[-2] = np.log1p(max(0, size or 0)) / 10
    row[-1] = float(size is None)
    return row


def logit(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-6, 1 - 1e-6) / np.clip(1 - p, 1e-6, 1))


@dataclass
class Logistic:
    """Logistic regression by Newton steps, with a quadratic penalty."""

    penalty: float = 1.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def fit(self, x: np.ndarray, y: np.ndarray) -> "Logistic":
        x = np.column_stack([x, np.ones(len(x))])
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], self.penalty)
        ridge[-1] = 1e-6
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
            self.weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * self.weights)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


@dataclass
class CoTrained:
    """Both views' classifiers, their calibration, and the share of positives."""

    vocabulary: dict[str, int]
    views: list[Logistic]
    calibration: list[Logistic]
    prior: float

    def text_row(self, text: str | None, found: list[str], distinct: set[str]) -> list[float]:
        row = np.zeros(len(self.vocabulary))
        row[[self.vocabulary[t] for t in self.vocabulary.keys() & distinct]] = 1
        return [*row, *shape(text, found, len(distinct))]

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability from both calibrated views, as independent evidence over the prior."""
        if not self.views:
            return np.full(len(views[0]), self.prior)
        total = -logit(np.array(self.prior)) * (len(views) - 1)
        for x, view, scale in zip(views, self.views, self.calibration):
            total = total + logit(scale.predict(logit(view.predict(x))[:, None]))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def co_train(views: list[np.ndarray], label: np.ndarray, vocabulary: dict[str, int]) -> CoTrained:
    """Train on rows whose ``label`` is 0 or 1 and exchange labels on those where it is NaN."""
    known = np.flatnonzero(~np.isnan(label))
    prior = float(label[known].mean()) if len(known) else 0.5
    if len(known) < 20 or prior in (0.0, 1.0):
        return CoTrained(vocabulary, [], [], prior)
    held, taught = known[::4], np.setdiff1d(known, known[::4])
    open_rows = np.flatnonzero(np.isnan(label))
    labels = [label.copy(), label.copy()]
    for turn in range(ROUNDS + 1):
        models = []
        for x, y in zip(views, labels):
            rows = np.concatenate([taught, open_rows[~np.isnan(y[open_rows])]])
            models.append(Logistic().fit(x[rows], y[rows]))
        if turn == ROUNDS or not len(open_rows):
            break
        for own, other in ((0, 1), (1, 0)):
            chance = models[own].predict(views[own][open_rows])
            free = np.isnan(labels[other][open_rows])
            for value, sure in ((1.0, chance), (0.0, 1 - chance)):
                best = np.argsort(-sure, kind="stable")
                best = best[free[best] & (sure[best] >= CONFIDENT)][:EXCHANGED]
                labels[other][open_rows[best]] = value
    scales = [Logistic(0.01).fit(logit(m.predict(x[held]))[:, None], label[held]) for m, x in zip(models, views)]
    return CoTrained(vocabulary, models, scales, prior)


def _sample(df: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by the hash of the id, and never more than twice as many."""
    count = df.count()
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
    return df.filter(draw < 1_000_003 * most / max(count, 1)).limit(2 * most)


def train(documents: DataFrame, labels: DataFrame, target: str, id_col: str = "doc_id") -> CoTrained:
    """Co-train for the 0/1 column ``target`` of ``labels`` on a bounded sample of documents.

    Terms are chosen by how much more often labelled documents of one class
    have them. Null labels and unlabelled documents count as unlabelled.
    """
    known = labels.groupBy(id_col).agg(F.max(target).cast("double").alias("label")).dropna()
    columns = [F.col(id_col).alias("id"), "text", "lang", "source", "n_chars"]
    rows = documents.select(*columns).join(known.withColumnRenamed(id_col, "id"), "id", "left")
    sample = _sample(rows.filter("label IS NOT NULL"), LABELLED).union(_sample(rows.filter("label IS NULL"), UNLABELLED))
    sample = sample.checkpoint()

    def build_terms():
        return lambda batch: {"label": batch.column(1), "term": [sorted({*terms(t)}) for t in batch.column(0).to_pylist()]}

    having = map_batches(sample.filter("label IS NOT NULL").select("text", "label"), "label double, term array<string>", build_terms)
    sizes = dict(having.groupBy("label").count().collect())
    bad, good = max(1, sizes.get(0.0, 0)), max(1, sizes.get(1.0, 0))
    counts = having.select("label", F.explode("term").alias("term")).groupBy("term")
    counts = counts.agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    share = (F.col("a") + F.col("b") + 1) / (bad + good + 2)
    distance = F.abs(F.col("a") / good - F.col("b") / bad) / F.sqrt(share * (1 - share) * (1 / good + 1 / bad))
    chosen = counts.orderBy(distance.desc(), "term").limit(TERMS).select("term").collect()
    model = CoTrained({r["term"]: i for i, r in enumerate(chosen)}, [], [], 0.5)

    drawn = _viewed(sample, model, lambda text, meta: {"text_view": text.tolist(), "meta_view": meta.tolist()},
                    "text_view array<float>, meta_view array<float>").orderBy("id").collect()
    views = [np.array([r[name] for r in drawn]) for name in ("text_view", "meta_view")]
    label = np.array([np.nan if r["label"] is None else r["label"] for r in drawn])
    return co_train(views, label, model.vocabulary)


def _viewed(rows: DataFrame, model: CoTrained, result, schema: str) -> DataFrame:
    """Apply ``result`` to both views of ``rows`` (id, text, lang, source, n_chars, label)."""

    def build():
        def view(batch: pa.RecordBatch) -> dict[str, object]:
            text, lang, source, size = (batch.column(i).to_pylist() for i in (1, 2, 3, 4))
            found = [terms(t) for t in text]
            texts = np.array([model.text_row(t, f, {*f}) for t, f in zip(text, found)])
            metas = np.array([*map(metadata, lang, source, size)])
            return {"id": batch.column(0), "label": batch.column(5), **result(texts, metas)}

        return view

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, label double, {schema}", build)


def score(documents: DataFrame, models: dict[str, CoTrained], id_col: str = "doc_id") -> DataFrame:
    """Each document's ``id_col`` and one score for every model, named as in ``models``.

    Null texts and metadata count as empty and unknown; repeated rows are scored
    each on their own; without enough labels every score is the labelled share.
    """
    names = list(models)
    rows = documents.select(F.col(id_col).alias("id"), "text", "lang", "source", "n_chars", F.lit(None).cast("double").alias("label"))

    def build():
        def judge(batch: pa.RecordBatch) -> dict[str, object]:
            text, lang, source, size = (batch.column(i).to_pylist() for i in (1, 2, 3, 4))
            found = [terms(t) for t in text]
            distinct, metas = [{*f} for f in found], np.array([*map(metadata, lang, source, size)])
            scores = {
                name: model.score([np.array([model.text_row(*t) for t in zip(text, found, distinct)]), metas])
                for name, model in models.items()
            }
            return {"id": batch.column(0), **scores}

        return judge

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, ", ".join([f"id {kind}", *[f"{n} double" for n in names]]), build).toDF(id_col, *names)
