"""A toxicity score for texts, learnt by weak supervision.

Many simple voters, words and word beginnings that toxic texts favour or repeat
and a few patterns, each judge a text or abstain.  A generative model of their votes
estimates how accurate each is and which of them agree beyond what the label
explains.  Its posterior labels train a linear classifier over the votes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stored

PATTERNS = ("no term", "several terms", "one term in 50 words", "mostly capitals", "many marks")

#: A text repeats a word beginning if twice or more, and at least one in so many words, begin so.
#: Each rate makes voters of its own; which of them are used is decided like for any other term.
RATES = (30, 100, 300, 1000)


@dataclass
class ToxicityModel:
    """``terms`` end in ``*`` where they stand for any word that begins so, in ``+`` and one of ``RATES`` if only for repeated ones.

    ``weights`` are theirs and the patterns'.
    """

    terms: list[str]
    weights: np.ndarray
    bias: float


def voter(terms: list[str]) -> Callable[[str], np.ndarray]:
    """A function from a text to its votes: 1 toxic, -1 clean, 0 none; one per term and pattern."""
    import ahocorasick

    automaton, rates = ahocorasick.Automaton(), np.zeros(len(terms))
    for i, term in enumerate(terms):
        word, _, rate = term.rstrip("*").partition("+")
        rates[i] = int(rate or 0)
        automaton.add_word(word, [*automaton.get(word, []), (i, len(word), term != word)])
    if terms:
        automaton.make_automaton()

    def vote(text: str) -> np.ndarray:
        votes, lower, met = np.zeros(len(terms) + len(PATTERNS), np.int8), text.lower(), []
        for end, found in automaton.iter(lower) if terms else ():
            for i, length, begins in found:
                start = end - length
                if (start < 0 or not lower[start].isalnum()) and (begins or not lower[end + 1 : end + 2].isalnum()):
                    met.append((i, start))
        words = text.count(" ") + 1
        times = np.bincount([i for i, _ in met], minlength=len(terms)) if met else np.zeros(len(terms))
        votes[: len(terms)] = np.where(rates > 0, (times > 1) & (times * rates >= words), times > 0)
        hits = {start for i, start in met if votes[i]}
        signs = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        capitals = np.count_nonzero((signs >= 65) & (signs <= 90)) / (1 + len(text))
        marks = sum(map(text.count, "!*#$%&")) / (1 + len(text))
        votes[len(terms) :] = (-(not hits), len(hits) > 1, 50 * len(hits) >= words, capitals > 0.5, marks > 0.1)
        return votes

    return vote


def posterior_labels(votes: np.ndarray, prior: float, given: np.ndarray | None = None, times: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """The chance of label 1 for each row of ``votes``, by expectation maximisation; a row counts ``times`` times.

    Every voter has chances of voting 1, 0 and -1 for either label.  A voter that
    agrees with others beyond what the label explains counts for less: its
    evidence is divided by the sum of its correlations, its own (1) included.

    ``given`` labels (0, 1, or -1 where there is none) are one more voter, whose
    accuracy is estimated like that of the others but which no correlation
    lessens.  They also say where the estimates start.
    """
    given = np.full(len(votes), -1) if given is None else given
    times = np.ones(len(votes)) if times is None else times
    votes = np.column_stack([votes, np.where(given < 0, 0, 2 * given - 1)])
    kinds = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(np.float32)
    chance = np.where(given >= 0, given > 0, (votes > 0).any(axis=1)) * 0.8 + 0.1
    for _ in range(rounds):
        either = []
        for p in (chance, 1 - chance):
            either.append((np.einsum("n,nvk->vk", p * times, kinds) + 0.1) / ((p * times).sum() + 0.3))
        expected = chance[:, None] * np.einsum("vk,k->v", either[0], [-1, 0, 1]) + (1 - chance[:, None]) * np.einsum("vk,k->v", either[1], [-1, 0, 1])
        rest = (votes - expected)[:, :-1]
        alike = (rest * times[:, None]).T @ rest / times.sum()
        scale = np.sqrt(np.diag(alike)) + 1e-3
        share = 1 / np.maximum(1, np.clip(alike / np.outer(scale, scale), 0, 1).sum(axis=0))
        evidence = np.einsum("nvk,vk->nv", kinds, np.log(either[0] / either[1])) @ np.append(share, 1)
        chance = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return chance


def fit_linear(features: np.ndarray, target: np.ndarray, times: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last for the constant, by Newton steps; a row counts ``times`` times."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (p - target)) + penalty * w
        w -= np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000, terms: int = 300) -> ToxicityModel:
    """A model learnt from ``docs``, of which ``labels`` (``doc_id``, ``toxic``) covers some.

    The terms are words, and word beginnings of four to nine letters, found or
    repeated in 1 of 50 toxic texts or more and at least 30 times as often there as
    in clean ones, at most ``terms`` of them.  They are looked for in at most ``most``
    labelled documents, chosen by a hash of their id.  The label model and the
    classifier learn from their votes on these and on as many documents without a
    label.  Equal texts count once; rows without id or label are passed over.
    Without toxic texts there are no terms and all scores are low.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_id"), "toxic")
    chosen = stored(chosen.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most), "toxic-labels")
    others = docs.select(F.col("doc_id").alias("_id")).where("_id is not null").distinct().join(labels.select(F.col("doc_id").alias("_id")), "_id", "left_anti")
    others = others.orderBy(F.xxhash64("_id"), "_id").limit(most).withColumn("toxic", F.lit(-1).cast(chosen.schema["toxic"].dataType))
    chosen = stored(chosen.union(others), "toxic-sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    texts = rows.select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    texts = stored(texts.groupBy(F.xxhash64("text").alias("_digest")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")), "toxic-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def beginnings(letters: int) -> Column:
        return F.transform(F.filter("words", lambda w: F.length(w) >= letters), lambda w: F.concat(F.left(w, F.lit(letters)), F.lit("*")))

    said = texts.where("toxic >= 0").select("_digest", "toxic", (F.regexp_count("text", F.lit(" ")) + 1).alias("size"), words.alias("words"))
    said = said.select("_digest", "toxic", "size", F.explode(F.concat("words", *map(beginnings, range(4, 10)))).alias("term"))
    times = said.groupBy("_digest", "toxic", "size", "term").agg(F.count(F.lit(1)).alias("times"))
    repeated = F.col("term").endswith("*") & (F.col("times") > 1)
    rates = [F.when(repeated & (F.col("times") * r >= F.col("size")), F.regexp_replace("term", r"\*$", f"+{r}")) for r in RATES]
    counts = (
        times.select("toxic", F.explode(F.array_compact(F.array("term", *rates))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(F.col("bad") >= max(3, toxic / 50))
        .where((F.col("bad") / max(toxic, 1)) >= 30 * (F.col("good") / max(clean, 1)))
    )
    found = [r["term"] for r in counts.orderBy(F.desc(F.col("bad") / (F.col("good") + 1)), "term").limit(terms).collect()]
    if not toxic:
        return ToxicityModel([], np.zeros(len(PATTERNS)), -3.0)
    # Most texts get the same few votes; each such row comes to the driver once.
    rows = texts.select("toxic", vote_on(F.col("text"), found).alias("votes")).groupBy("toxic", "votes").count().orderBy("toxic", "votes").collect()
    given, times = (np.array([r[c] for r in rows]) for c in ("toxic", "count"))
    votes = np.frombuffer(b"".join(r["votes"] for r in rows), np.int8).reshape(len(rows), -1)
    weights = fit_linear(votes, posterior_labels(votes, (toxic + 1) / (toxic + clean + 2), given, times), times)
    return ToxicityModel(found, weights[:-1], float(weights[-1]))


def vote_on(text: Column, terms: list[str]) -> Column:
    """The votes on ``text``, a signed byte each."""
    made: list[Callable[[str], np.ndarray]] = []

    @F.arrow_udf("binary")
    def votes(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(voter(terms))
        return pa.array([made[0](t.as_py() or "").tobytes() for t in texts], pa.binary())

    return votes(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of ``text`` from 0 to 1: how likely it is toxic (null counts as empty)."""
    made: list[Callable[[str], np.ndarray]] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(voter(model.terms))
        sums = np.array([made[0](t.as_py() or "") @ model.weights for t in texts], float) + model.bias
        return pa.array(1 / (1 + np.exp(-sums)))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below 0.5."""
    return docs.where(toxicity(docs["text"], model) < 0.5)
