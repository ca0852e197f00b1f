"""Toxicity scores from weak supervision: many word and pattern voters, a label model, a linear classifier."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored

WORD = re.compile(r"[^\W\d_]+")
MOST_SILENT = 0.2


def terms(text: str | None) -> set[str]:
    """What voters look for in a text: its words in small letters, and the stems of three to six letters that they start with."""
    return {t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)}


def word_terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in range(3, min(7, len(word))))]


@dataclass
class LabelModel:
    """How often each voter speaks up on toxic and on clean texts, and how much its say counts beside related voters."""

    toxic_share: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    weight: np.ndarray

    def odds(self, votes: np.ndarray) -> np.ndarray:
        """Log odds that each text is toxic. Voters that abstain say nothing; that all abstain counts as a vote."""
        say = np.log(self.on_toxic / self.on_clean) * self.weight
        return np.log(self.toxic_share / (1 - self.toxic_share)) + with_silence(votes) @ say


def with_silence(votes: np.ndarray) -> np.ndarray:
    return np.hstack([votes, ~votes.any(1, keepdims=True)])


def fit_label_model(votes: np.ndarray, labels: np.ndarray, label_odds: float = 4.0, rounds: int = 15) -> np.ndarray:
    """Chance that each text is toxic, from voters whose accuracies and correlations are estimated by expectation maximisation.

    Given the truth, voters that still speak up together are correlated; each
    one's say is divided by the sum of its clear correlations, its own included.
    The given labels may be wrong: they count as one more voter, with log odds
    ``label_odds``.
    """
    n, heard = len(votes), with_silence(votes)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    guess = np.clip(labels, 0.02, 0.98)
    for _ in range(rounds):
        on_toxic = (guess @ heard + 0.5) / (guess.sum() + 1)
        on_clean = ((1 - guess) @ heard + 0.5) / (n - guess.sum() + 1)
        rest = heard - guess[:, None] * on_toxic - (1 - guess)[:, None] * on_clean
        size = np.sqrt((rest ** 2).mean(0)) + 1e-9
        related = np.abs(rest.T @ rest / n / size[:, None] / size)
        weight = 1 / np.where(related > max(0.3, 4 / np.sqrt(n)), related, 0)[:-1].sum(0).clip(1)
        weight[-1] = 1
        odds = LabelModel(share, on_toxic, on_clean, weight).odds(votes) + label_odds * (2 * labels - 1)
        guess = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return guess


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps; the last one is the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    keep = np.append(np.full(votes.shape[1], penalty), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (target - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    constant: float
    memo: dict[str, list[str]] = field(default_factory=dict)  # terms with a weight, by word
    memo_words: int = 200_000

    def score(self, text: str | None) -> float:
        heard = set()
        for word in set(WORD.findall((text or "").lower())):
            known = self.memo.get(word)
            if known is None:
                known = [t for t in word_terms(word) if t in self.weights]
                if len(word) <= 64 and len(self.memo) < self.memo_words:
                    self.memo[word] = known
            heard.update(known)
        odds = math.fsum([self.constant, *(self.weights[t] for t in heard)])
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, odds))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, voters: int = 256, by_chance: float = 0.01, most_rows: int = 20_000, seed: int = 5) -> ToxicityModel:
    """Learn from labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    About ``most_rows`` labelled rows are used, drawn by a hash of the id. The
    ``voters`` terms most tied to toxic texts there get a vote each, if they are
    in toxic texts four times in five and so closely tied that only
    ``by_chance`` of all terms are expected to be so by chance. The label model
    turns votes into posterior labels, on which the classifier is fitted. A text
    in which no voter speaks up scores MOST_SILENT at most, however many
    labelled texts are toxic. Without rows of both labels all score 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(terms(t.as_py())) for t in batch.column("text")], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], ["toxic", "terms"])

    # The draw has a fixed bound, so it may be sent to all executors.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    texts = stored(texts.mapInArrow(split, "toxic int, terms array<string>"), "labelled-terms")
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, -30.0)
    n1, n0 = sizes[1], sizes[0]
    seen = texts.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    base = (F.col("a") + F.col("b")) / (n1 + n0)
    tie = (F.col("a") / n1 - F.col("b") / n0) / F.sqrt(base * (1 - base) * (1 / n1 + 1 / n0) + 1e-9)
    ties = stored(seen.select("term", "a", "b", tie.alias("tie")), "term-ties")
    least_tie = math.sqrt(2 * math.log(max(1, ties.count()) / by_chance))
    lexicon = [r.term for r in ties.where((F.col("tie") > least_tie) & (F.col("a") >= 4 * F.col("b"))).orderBy(F.desc("tie"), "term").limit(voters).collect()]
    silent = math.log(MOST_SILENT / (1 - MOST_SILENT))
    if not lexicon:
        return ToxicityModel({}, min(silent, math.log(n1 / n0)))
    place = {t: i for i, t in enumerate(lexicon)}
    heard = texts.select("toxic", F.array_intersect("terms", F.array(*map(F.lit, lexicon))).alias("terms")).collect()
    votes = np.zeros((len(heard), len(lexicon)))
    for i, row in enumerate(heard):
        votes[i, [place[t] for t in row.terms]] = 1
    posterior = fit_label_model(votes, np.array([r.toxic for r in heard], float))
    weights = fit_linear(votes, posterior)
    return ToxicityModel(dict(zip(lexicon, weights[:-1].tolist())), min(silent, float(weights[-1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the chance ``score`` that each whole text is toxic; NULL counts as an empty text."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Documents that score below ``threshold``, with their columns as they are."""
    names = docs.columns

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            yield batch.filter(pa.array([model.score(t.as_py()) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
