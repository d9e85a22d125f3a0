"""Quality classification with hierarchical empirical Bayes.

A small classifier reads the evidence in a document's own text. Its verdicts are averaged over
the paths and hosts that documents come from, and each average is shrunk: a path toward its
host, a host toward the corpus, by as much as hosts and paths turn out to differ. Sites with
few documents so stay near the general prior. A document is judged by its own evidence on top
of what the other documents of its path say.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.wordhash import buffers, slices, window_hashes, word_hashes
from shoplens.llm.work import written
from shoplens.session import ship_package

FEATURES = ["symbols", "separators", "capitals", "exclamations", "digits", "stutter",
            "repeated_runs", "word_length", "stops"]
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)


def _classes() -> np.ndarray:
    table = np.zeros((6, 256), bool)
    table[0, list(b"#*$%&<>{}=^~_\\@")] = True
    table[1, list(b"|")] = True
    table[2, _UPPER] = True
    table[3, list(b"!?")] = True
    table[4, _DIGIT] = True
    table[5, list(b".,;:")] = True
    return table


_CLASSES = _classes()
_LETTER = np.zeros(256, bool)
_LETTER[_UPPER] = _LETTER[_LOWER] = True
_LETTER[128:] = True


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: shares of odd characters and of repeated words."""
    raw, bounds = buffers(texts)
    words, first = word_hashes(raw, bounds, fold_case=True)
    n_words = np.maximum(np.diff(first), 1)
    out = np.zeros((len(bounds) - 1, len(FEATURES)))
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = 0
    runs = window_hashes(words, 4)
    for row, (a, b, c, d) in enumerate(zip(bounds[:-1], bounds[1:], first[:-1], first[1:])):
        if c == d:
            continue
        seen = np.bincount(raw[a:b], minlength=256)
        counts, letters = _CLASSES @ seen, max(1, seen[_LETTER].sum())
        inside = runs[c:max(c, d - 3)]
        out[row] = [counts[0] / (d - c), counts[1] / (d - c), counts[2] / letters,
                    counts[3] / (d - c), counts[4] / (b - a), again[c:d].sum() / (d - c),
                    1 - len(np.unique(inside)) / max(1, len(inside)),
                    np.log(letters / (d - c)), counts[5] / (d - c)]
    return np.column_stack([out, np.log(n_words)])


@dataclass
class QualityModel:
    """A logistic regression on text features and the share of good documents it learned from."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio of good to bad, without the prior."""
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return self.weights[0] + x @ self.weights[1:] - np.log(self.prior / (1 - self.prior))


def fit(features: np.ndarray, good: np.ndarray, ridge: float = 1.0,
        rounds: int = 30) -> QualityModel:
    """Logistic regression by Newton's method with a ridge penalty.

    Without examples of both kinds the evidence is 0 for every text.
    """
    prior = (good.sum() + 1) / (len(good) + 2)
    if good.all() or not good.any():
        return QualityModel(np.zeros(features.shape[1]), np.ones(features.shape[1]),
                            np.r_[np.log(prior / (1 - prior)), np.zeros(features.shape[1])], prior)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = np.column_stack([np.ones(len(features)), np.clip((features - mean) / scale, -8, 8)])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights += np.linalg.solve(hessian, x.T @ (good - p) - penalty @ weights)
    return QualityModel(mean, scale, weights, prior)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            rows = text_features(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["good"], pa.array(list(rows), pa.list_(pa.float64()))], ["good", "features"])


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the classifier on at most ``sample`` labelled documents, chosen by a hash of the id.

    Ids with conflicting or NULL labels are not used; ``label_col`` is 1 for good documents.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.groupBy(F.col(id_col).alias("id"))
              .agg(F.min(label_col).alias("low"), F.max(label_col).alias("high"))
              .where("low = high and id is not null")
              .orderBy(F.xxhash64("id"), "id").limit(sample)
              .select("id", (F.col("low") == 1).alias("good")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most ``sample`` ids and flags are broadcast.
    rows = (texts.join(F.broadcast(chosen), "id").select("good", "text")
            .mapInArrow(_features, "good boolean, features array<double>").toArrow())
    if not len(rows):
        return fit(np.zeros((0, len(FEATURES) + 1)), np.zeros(0))
    return fit(np.array(rows["features"].to_pylist()), rows["good"].to_numpy().astype(float))


def _evidence(model: QualityModel) -> Callable:
    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                found = model.evidence(text_features(part["text"]))
                names = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), pa.array(found)],
                                                 [*names, "evidence"])
    return evidence


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _strength(groups: DataFrame, good: str, n: str, mean: Column) -> float:
    """How many documents' worth the prior of a group weighs, by the method of moments.

    Compares the spread of the groups' shares around ``mean`` with what chance alone gives.
    """
    n, noise = F.col(n), mean * (1 - mean)
    row = groups.agg(
        F.sum(n * F.pow(F.col(good) / n - mean, 2)).alias("spread"),
        (F.sum(noise) - F.sum(n * noise) / F.sum(n)).alias("chance"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"), F.avg(noise).alias("noise")).first()
    between = ((row["spread"] or 0) - (row["chance"] or 0)) / max(row["weight"] or 0, 1e-9)
    return min(1e6, max(1.0, (row["noise"] or 0) / max(between, 1e-9) - 1))


def site_posteriors(scored: DataFrame, prior: float) -> tuple[DataFrame, float]:
    """Shrunken shares of good documents from (host, path, evidence).

    -> host, path, path_n, path_good (expected good documents), host_n, host_good (those of the
    host, with the documents that the corpus's share stands for), host_share (posterior share of the
    host); and how many documents' worth the host's share weighs in that of a path
    """
    odds = float(np.log(prior / (1 - prior)))
    paths = written(scored.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("path_n"),
        F.sum(_probability(F.col("evidence") + odds)).alias("path_good")), "quality-sites")
    hosts = paths.groupBy("host").agg(F.sum("path_n").alias("n"), F.sum("path_good").alias("good"))
    mean = paths.agg(F.sum("path_good") / F.sum("path_n")).first()[0] or prior
    weight = _strength(hosts, "good", "n", F.lit(mean))
    hosts = hosts.select(F.col("host").alias("of_host"), (F.col("n") + weight).alias("host_n"),
                         (F.col("good") + mean * weight).alias("host_good"))
    hosts = hosts.withColumn("host_share", F.col("host_good") / F.col("host_n"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    # A written table has a known size: a small one is broadcast, and the documents stay put.
    paths = written(paths, "quality-sites")
    return paths, _strength(paths, "path_good", "path_n", F.col("host_share"))


def classify(docs: DataFrame, model: QualityModel, host: Column, path: Column,
             text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Judge every document by its text and its site.

    -> doc (the whole input row), evidence, site_share, quality (0 to 1), kept

    ``evidence`` is the log-likelihood ratio from the text alone. ``site_share`` is the
    posterior share of good documents on the path, leaving out the document itself there and on its
    host, so that a document alone on its host is judged by its text and the corpus. ``quality``
    combines the two, and ``kept`` says whether it reaches ``threshold``.

    NULL and empty texts have features of 0 and are judged like any other. NULL hosts and
    paths form a site of their own. Repeated rows each count. No rows give no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"),
                       host.cast("string").alias("host"), path.cast("string").alias("path"))

    def scored(rows: DataFrame) -> DataFrame:
        kept = rows.drop("text")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
        return rows.mapInArrow(_evidence(model), f"{columns}, evidence double")

    sites, strength = site_posteriors(scored(rows.drop("doc")), model.prior)
    own = _probability(F.col("evidence") + float(np.log(model.prior / (1 - model.prior))))
    others = (F.col("host_good") - own) / (F.col("host_n") - 1)
    share = ((F.col("path_good") - own + others * strength)
             / (F.col("path_n") - 1 + strength))
    share = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), share))
    sites = sites.withColumnsRenamed({"host": "site_host", "path": "site_path"})
    return (scored(rows)
            .join(sites, F.col("host").eqNullSafe(F.col("site_host"))
                  & F.col("path").eqNullSafe(F.col("site_path")))
            .withColumn("site_share", share)
            .withColumn("site_odds", F.log(F.col("site_share") / (1 - F.col("site_share"))))
            .withColumn("quality", _probability(F.col("evidence") + F.col("site_odds")))
            .select("doc", "evidence", "site_share", "quality",
                    (F.col("quality") >= threshold).alias("kept")))
