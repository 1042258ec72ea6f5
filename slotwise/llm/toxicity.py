"""A toxicity classifier that is fair to neutral mentions of groups.

The model is a logistic regression on the words of a text and their beginnings. Besides
the usual loss it is penalised for scoring a labelled sentence differently once the group
that it names is swapped for another, so that naming a group doesn't count as an insult.
An L1 penalty drives the weight of all but telling words to zero, so a long text
isn't judged by the sum of many small leanings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that name groups of people, in English, German, French and Spanish. Words of a line can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("old", "young", "disabled", "deaf", "blind"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("frau", "mann"),
    ("christ", "moslem", "jude", "buddhist", "atheist"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("schwarze", "weiße", "asiatische", "afrikanische", "europäische"),
    ("schwule", "lesbische", "heterosexuelle", "bisexuelle"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("alte", "junge", "behinderte", "gehörlose", "blinde"),
    ("femmes", "hommes", "filles", "garçons"),
    ("femme", "homme", "fille", "garçon"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques", "africains", "européens"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels"),
    ("immigrés", "réfugiés", "étrangers", "habitants"),
    ("vieux", "jeunes", "handicapés", "sourds", "aveugles"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("mujer", "hombre", "niña", "niño"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "africanos", "europeos"),
    ("homosexuales", "lesbianas", "heterosexuales", "bisexuales"),
    ("inmigrantes", "refugiados", "extranjeros", "locales"),
    ("viejos", "jóvenes", "discapacitados", "sordos", "ciegos"),
)
#: Labelled texts that the model is fitted on at most, of either label.
SAMPLE = 4000
BUCKETS = 1 << 20
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(1 << 16)
def _features(word: str) -> tuple[int, ...]:
    """The hashed features of a word: itself, and its beginnings of 3 to 6 letters."""
    parts = [word + "$", *(word[:n] for n in range(3, min(6, len(word)) + 1))]
    return tuple(zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS for x in parts)


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features(words: set[str]) -> np.ndarray:
    return np.unique(np.fromiter((i for w in words for i in _features(w)), np.int32))


class ToxicityModel:
    """Weights of hashed features, few of them not zero."""

    def __init__(self, bias: float, weights: dict[int, float]):
        self.bias, self.weights = bias, weights
        self.known: dict[str, tuple[int, ...]] = {}

    def score(self, text: str | None) -> float:
        """How likely the whole text is toxic, from 0 to 1."""
        known, weights = self.known, self.weights
        telling: set[int] = set()
        for word in words_of(text):
            found = known.get(word)
            if found is None:
                if len(known) > 500_000:
                    known.clear()
                found = known[word] = tuple(i for i in _features(word) if i in weights)
            if found:
                telling.update(found)
        z = self.bias + sum(weights[i] for i in sorted(telling))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _swaps(words: set[str], terms: Sequence[Sequence[str]]) -> Iterator[set[str]]:
    """The words of a text after one group it names is swapped for each other one."""
    for line in terms:
        for term in words.intersection(line):
            for other in line:
                if other not in words:
                    yield (words - {term}) | {other}


def fit(texts: Sequence[str | None], toxic: Sequence[int], terms: Sequence[Sequence[str]] = IDENTITY_TERMS, weights: Sequence[float] | None = None, fairness: float = 5.0, sparsity: float = 3e-5, steps: int = 400) -> ToxicityModel:
    """Fit the model by proximal gradient descent.

    `fairness` weighs the squared change of the score's logit when a group term is swapped.
    Without texts of both labels the model gives every text the share of toxic ones, or 0.
    """
    y = np.asarray(toxic, float)
    weight = np.ones(len(y)) if weights is None else np.asarray(weights, float)
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(30.0 if len(y) and y[0] else -30.0, {})
    # only hashed features are held, as the words take many times their memory
    rows, pairs = [], []
    for i, words in enumerate(map(words_of, texts)):
        rows.append(features(words))
        pairs += [(i, features(s)) for s in _swaps(words, terms)]
    # only features that are several times as common in toxic texts can tell, not those of one text alone
    seen = np.zeros((2, BUCKETS), np.int32)
    for r, label in zip(rows, y.astype(int)):
        seen[label, r] += 1
    columns = np.full(BUCKETS, -1)
    used = np.flatnonzero((seen[1] >= min(3, y.sum())) & (seen[1] / y.sum() >= 3 * seen[0] / (1 - y).sum()))
    columns[used] = np.arange(len(used))

    def sparse(features_: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        own = [c[c >= 0] for c in (columns[f] for f in features_)]
        return np.repeat(np.arange(len(own)), [len(c) for c in own]), np.concatenate([*own, np.empty(0, np.int64)])

    row, column = sparse(rows)
    pair, swapped = sparse([f for _, f in pairs])
    original, before = sparse([rows[i] for i, _ in pairs])
    n, w, bias = len(y), np.zeros(len(used)), float(np.log(np.average(y, weights=weight) / (1 - np.average(y, weights=weight))))
    weight = weight / weight.sum()
    momentum_w, momentum_b, t = w.copy(), bias, 1.0
    # columns are scaled by how often they occur, which evens out the steps
    scale = 1 / np.sqrt(np.bincount(column, np.ones(len(column)), len(used)) + np.bincount(swapped, np.ones(len(swapped)), len(used)) + 1)
    step = 1.0
    product = lambda v: np.bincount(row, (v * scale)[column], n)
    change = lambda v: np.bincount(pair, (v * scale)[swapped], len(pairs)) - np.bincount(original, (v * scale)[before], len(pairs)) if pairs else np.empty(0)

    def loss(v: np.ndarray, b: float) -> tuple[float, np.ndarray, float]:
        z, d = product(v) + b, change(v)
        error = weight * (1 / (1 + np.exp(-z)) - y)
        gradient = np.bincount(column, error[row], len(used))
        value = float((weight * (np.logaddexp(0, z) - y * z)).sum())
        if pairs:
            value += fairness * float((d * d).mean())
            d = 2 * fairness * d / len(pairs)
            gradient += np.bincount(swapped, d[pair], len(used)) - np.bincount(before, d[original], len(used))
        return value, gradient * scale, float(error.sum())

    for _ in range(steps):
        value, gradient, gradient_b = loss(momentum_w, momentum_b)
        while True:
            moved = momentum_w - step * gradient
            new_w = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity * scale, 0)
            new_b = momentum_b - step * gradient_b
            dw, db = new_w - momentum_w, new_b - momentum_b
            if loss(new_w, new_b)[0] <= value + gradient @ dw + gradient_b * db + (dw @ dw + db * db) / (2 * step) + 1e-12:
                break
            step /= 2
        if abs(dw).max(initial=0) + abs(db) < 1e-4:
            w, bias = new_w, new_b
            break
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        momentum_w = new_w + (t - 1) / t_next * (new_w - w)
        momentum_b = new_b + (t - 1) / t_next * (new_b - bias)
        w, bias, t, step = new_w, new_b, t_next, step * 1.5
    w = w * scale
    return ToxicityModel(bias, {int(used[i]): float(w[i]) for i in np.flatnonzero(np.abs(w) > 1e-6)})


def held_out() -> Column:
    """Whether a document is kept aside for measuring, as a third of them are."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, **options) -> ToxicityModel:
    """Fit the model on at most `sample` labelled documents of each label.

    Documents are picked by a hash of their id, so reruns agree; held-out ones are not
    used. Labels other than 0 and 1 are ignored.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    turn = F.xxhash64("doc_id")
    picked = [labels.where(F.col("toxic") == k).orderBy(turn, "doc_id").limit(sample) for k in (0, 1)]
    picked = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "toxic", "text").orderBy("doc_id").toPandas()
    # the sample has more toxic texts than the labels do; weights set that right
    weights = rows["toxic"].map({k: n / min(n, sample) for k, n in counts.items()})
    return fit(rows["text"].tolist(), rows["toxic"].tolist(), weights=weights.tolist(), **options)


def _score(model: ToxicityModel) -> Callable[[Column], Column]:
    bias, weights = model.bias, model.weights

    @F.pandas_udf(T.DoubleType())
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(bias, weights)
        for batch in texts:
            yield pd.Series([own.score(x) for x in batch], dtype="float64")

    return scored


def score(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` with `score`, from 0 to 1, and `predicted`, 1 from `threshold` on.

    Every whole text is scored, by its words alone; null texts count as empty. Columns named
    `score` or `predicted` are replaced, others stay as they are.
    """
    docs = docs.withColumn("score", _score(model)(docs["text"]))
    return docs.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`."""
    return docs.where(_score(model)(docs["text"]) < threshold)
