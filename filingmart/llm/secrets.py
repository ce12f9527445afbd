"""Find secrets in texts: fixed patterns, and a character network for what they miss."""

from __future__ import annotations

import logging
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.llm.common import chunks, read, stored

log = logging.getLogger(__name__)

#: Kinds in order, each with its pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),  # runs are taken whole, so shorter ones can be passed over
}
MODEL_KIND = "model"
#: What else may be a secret: long runs of key characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")

#: Characters of a candidate and around it that the network reads at a time, and how far apart it reads long ones.
INSIDE, AROUND, STEP = 48, 16, 24
#: Windows that one task learns from at a time, about, and the secrets among them at least, if there are as many.
SHARD_WINDOWS, SHARD_SECRETS = 50_000, 50
#: How often the tasks learn from all windows and their networks are averaged.
ROUNDS = 2
#: Share of known secrets that the threshold must still find.
RECALL = 0.98


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches that are long enough; kinds are numbered in order."""
    spans = []
    for kind, (name, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if name == "assign" and ":" not in text and "=" not in text or name == "access" and "AKIA" not in text:
            continue
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def other_candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, bool]]:
    """``(start, end, touched)`` of all runs of key characters that do not lie wholly inside one of the sorted spans.

    ``touched`` tells whether a span has a part of the run.
    """
    starts = [s for s, _, _ in spans]
    reach = [0, *accumulate((e for _, _, e in spans), max)]  # how far the first spans go
    return [(start, end, reach[bisect_left(starts, end)] > start) for start, end in (m.span() for m in CANDIDATE.finditer(text))
            if reach[bisect_right(starts, start)] < end]


def windows(text: str, start: int, end: int) -> list[str]:
    """What the network reads of a candidate: pieces of ``INSIDE`` characters with those around them at fixed places.

    A long candidate has several that overlap, the last one at its end.
    """
    last = max(start, end - INSIDE)
    return [text[max(0, at - AROUND):at].rjust(AROUND, "\0") + text[at:min(end, at + INSIDE)].ljust(INSIDE, "\0")
            + text[min(end, at + INSIDE):min(end, at + INSIDE) + AROUND].ljust(AROUND, "\0") for at in [*range(start, last, STEP), last]]


def codes_of(pieces: list[str]) -> np.ndarray:
    """The characters of windows as numbers, a row for each window; all beyond ASCII are one."""
    points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, 127).astype(np.uint8).reshape(len(pieces), INSIDE + 2 * AROUND)


class CharacterNetwork:
    """One convolution over characters, the largest response of each filter, and a logistic output."""

    def __init__(self, filters: int = 24, width: int = 5, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.width = width
        self.weights = {"letters": rng.normal(0, 0.3, (128, 8)), "filters": rng.normal(0, 0.2, (width * 8 + 2, filters)),
                        "bias": np.zeros(filters), "out": rng.normal(0, 0.2, filters), "base": np.zeros(1)}
        self.threshold = 0.5
        size = AROUND * 2 + INSIDE - width + 1
        place = np.arange(size) + width // 2
        self.place = np.stack(((place >= AROUND) & (place < AROUND + INSIDE), place < AROUND), axis=1).astype(float)

    @classmethod
    def of(cls, weights: np.ndarray) -> CharacterNetwork:
        """The network with these weights, as :meth:`flat` gives them."""
        network, at = cls(), 0
        for name, own in network.weights.items():
            network.weights[name] = weights[at:at + own.size].reshape(own.shape)
            at += own.size
        return network

    def flat(self) -> np.ndarray:
        return np.concatenate([own.ravel() for own in self.weights.values()])

    def _forward(self, codes: np.ndarray) -> tuple:
        w = self.weights
        letters = w["letters"][codes]
        size = codes.shape[1] - self.width + 1
        seen = np.concatenate([letters[:, k:k + size] for k in range(self.width)]
                              + [np.broadcast_to(self.place, (len(codes), *self.place.shape))], axis=2)
        response = seen @ w["filters"] + w["bias"]
        best = response.argmax(axis=1)
        top = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return seen, best, top, 1 / (1 + np.exp(-(top @ w["out"] + w["base"])))

    def scores(self, pieces: list[str]) -> np.ndarray:
        """The chance of each window to hold a secret.

        What a character adds to each filter at each place in it is looked up, not
        multiplied again for every window.
        """
        w = self.weights
        adds = [(w["letters"] @ part).astype(np.float32) for part in w["filters"][:-2].reshape(self.width, 8, -1)]
        place = (self.place @ w["filters"][-2:] + w["bias"]).astype(np.float32)
        out = np.zeros(len(pieces))
        for at in range(0, len(pieces), 256):
            codes = codes_of(pieces[at:at + 256])
            response = np.repeat(place[None], len(codes), axis=0)
            for k, add in enumerate(adds):
                response += add.take(codes[:, k:k + len(place)], axis=0)
            top = np.maximum(response.max(axis=1), 0).astype(float)
            out[at:at + 256] = 1 / (1 + np.exp(-((top * w["out"]).sum(axis=1) + w["base"])))
        return out

    def best_scores(self, candidates: list[list[str]]) -> np.ndarray:
        """The highest score among the windows of each candidate; equal windows are scored once."""
        if not candidates:
            return np.zeros(0)
        number: dict[str, int] = {}
        places = [number.setdefault(piece, len(number)) for pieces in candidates for piece in pieces]
        firsts = np.cumsum([0] + [len(pieces) for pieces in candidates[:-1]])
        return np.maximum.reduceat(self.scores(list(number))[places], firsts)

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 12, rate: float = 0.01) -> None:
        rng, moments = np.random.default_rng(1), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        balance = np.where(labels > 0, len(labels) / (2 * max(1, labels.sum())), len(labels) / (2 * max(1, (1 - labels).sum())))
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), 64):
                rows, step = order[at:at + 64], step + 1
                for name, slope in self._slopes(codes[rows].astype(np.int64), labels[rows], balance[rows]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    self.weights[name] -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, codes: np.ndarray, labels: np.ndarray, balance: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        seen, best, top, chance = self._forward(codes)
        error = balance * (chance - labels) / len(codes)
        back = error[:, None] * w["out"] * (top > 0)
        chosen = np.take_along_axis(seen, best[:, :, None], 1)  # text, filter, input
        filters = np.einsum("tfi,tf->if", chosen, back)
        inputs = np.einsum("tf,if->tfi", back, w["filters"])[:, :, :-2].reshape(*back.shape, self.width, 8)
        read = np.take_along_axis(codes, (best[:, :, None] + np.arange(self.width)).reshape(len(codes), -1), 1)
        letters = np.bincount((read[:, :, None] * 8 + np.arange(8)).ravel(), inputs.ravel(), w["letters"].size).reshape(-1, 8)
        return {"letters": letters, "filters": filters, "bias": back.sum(0), "out": error @ top, "base": error.sum()[None]}

    def calibrate(self, scores: np.ndarray, secrets: np.ndarray, recall: float = RECALL) -> None:
        """The highest threshold that finds ``recall`` of the secrets, given how many have each score."""
        order = np.argsort(scores)
        found = np.cumsum(secrets[order])
        self.threshold = float(scores[order][np.searchsorted(found, int((1 - recall) * found[-1]), "right")])


class CrossedNetworks(CharacterNetwork):
    """Two networks: each learned from one half of the candidates and scores those of the other."""

    def __init__(self, networks: list[CharacterNetwork]):
        self.networks, self.threshold = networks, 0.5

    def best_scores(self, candidates: list[list[str]]) -> np.ndarray:
        half, out = np.array([half_of(pieces) for pieces in candidates], int), np.zeros(len(candidates))
        for k, network in enumerate(self.networks):
            own = np.flatnonzero(half == k)
            out[own] = network.best_scores([candidates[i] for i in own])
        return out


def half_of(pieces: list[str]) -> int:
    """The half that a candidate belongs to, by how it begins, so that equal ones stay together wherever they stand."""
    return crc32(pieces[0][AROUND:-AROUND].encode("utf-8", "surrogatepass")) % 2


def labelled_findings(text: str) -> Iterator[tuple[list[str], bool]]:
    """Windows of each candidate and the label that the patterns give it: a secret they find, or not.

    A candidate that a span has a part of is neither.
    """
    spans = base_spans(text)
    for start, _, end in spans:
        value = CANDIDATE.search(text, start, end)
        if value:
            yield windows(text, *value.span()), True
    for start, end, touched in other_candidates(text, spans):
        if not touched:
            yield windows(text, start, end), False


def labelled_windows(docs: DataFrame) -> DataFrame:
    """``(half, secret, first, piece)``: all different windows of all documents, and which are the first of a candidate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows, _, _ in chunks(batch)):
            found = {(half_of(pieces), secret, k == 0, piece) for text in rows.column("text")
                     for pieces, secret in labelled_findings(text.as_py() or "") for k, piece in enumerate(pieces)}
            if found:
                kinds = [pa.int32(), pa.bool_(), pa.bool_(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)],
                                                 ["half", "secret", "first", "piece"])

    return docs.select(F.col("text").cast("string")).mapInArrow(
        run, "half int, secret boolean, first boolean, piece string").distinct()


def learn(found: DataFrame, others: int, secrets: int) -> dict[int, CharacterNetwork]:
    """A network for each half of ``found``, which has about so many other windows and at least so many secret ones.

    Windows are dealt out to shards of bounded size.  In each round every shard
    trains the network on its windows, and the mean of all their weights goes on.
    Rare secrets go to several shards, so that each has some.
    """
    shards = -(-(others + secrets) // SHARD_WINDOWS)
    copies = min(shards, -(-SHARD_SECRETS * shards // secrets))
    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("secret"), copies - 1).otherwise(0)))
    dealt = found.select("half", "secret", "piece", turn.alias("turn")).withColumn(
        "shard", F.pmod(F.pmod(F.xxhash64("piece"), F.lit(shards)) + F.col("turn"), F.lit(shards))).repartition(2 * shards, "half", "shard")
    networks = {r.half: CharacterNetwork() for r in found.select("half").distinct().collect()}

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("secret", "ascending"), ("piece", "ascending")])
        half, labels = table["half"][0].as_py(), table["secret"].to_numpy().astype(float)
        codes, known = codes_of(table["piece"].to_pylist()), np.flatnonzero(labels)
        # few secrets among many others are read more often, so that most steps see one
        often = (len(codes) - len(known)) // (8 * max(1, len(known)))
        rows = np.concatenate((np.arange(len(codes)), np.repeat(known, max(0, often - 1))))
        network = networks[half]
        network.fit(codes[rows], labels[rows], rounds=min(4, max(1, SHARD_WINDOWS // len(rows))))
        return pa.table({"half": pa.array([half], pa.int32()), "weights": pa.array([network.flat()], pa.list_(pa.float64()))})

    for _ in range(ROUNDS):
        weights = dealt.groupBy("half", "shard").applyInArrow(train, "half int, weights array<double>")
        # decimals add up to the same in any order
        mean = weights.select("half", F.posexplode("weights").alias("at", "weight")).groupBy("half", "at").agg(
            F.avg(F.col("weight").cast("decimal(20,12)")).cast("double").alias("weight")).orderBy("half", "at").collect()
        networks = {half: CharacterNetwork.of(np.array([r.weight for r in mean if r.half == half])) for half in networks}
    return networks


def train_network(docs: DataFrame) -> CharacterNetwork:
    """Fit networks on all windows with and without secrets of all documents.

    Candidates are dealt into halves, and each half is scored by the network that
    learned from the other.  So all known secrets set the threshold, by scores of
    their first windows from a network that had not seen them.  When a half has no
    secrets or no other candidates, one network learns from both and scores both.
    Without secrets or without other candidates at all there is nothing to learn
    from: a warning says so, and the network finds nothing.
    """
    found = stored(labelled_windows(docs))
    counts = {(r.half, r.secret): r["count"] for r in found.groupBy("half", "secret").count().collect()}
    others, secrets = ([counts.get((half, secret), 0) for half in (0, 1)] for secret in (False, True))
    if not sum(others) or not sum(secrets):
        log.warning("no known %s to learn from; only the patterns find secrets", "secrets" if sum(others) else "other candidates")
        network = CharacterNetwork()
        network.threshold = 1.1
        return network
    if all(others + secrets):
        learned = learn(found, max(others), min(secrets))
        network = CrossedNetworks([learned[1], learned[0]])
    else:
        network = CrossedNetworks([learn(found.withColumn("half", F.lit(0)), sum(others), sum(secrets))[0]] * 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.best_scores([[piece] for piece in batch.column("piece").to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], ["score"])

    scores = found.where("secret and first").select("piece").mapInArrow(score, "score double")
    levels = scores.groupBy((F.floor(F.col("score") * 10_000) / 10_000).alias("level")).count().collect()
    network.calibrate(np.array([r.level for r in levels], float), np.array([r["count"] for r in levels]))
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """``(doc_id, spans)`` of every document: ``kind``, ``start`` and ``end`` (exclusive) of secrets, in characters.

    The patterns' spans always stay.  Of all other candidates the network adds
    those it scores at its threshold or above, as kind ``model``.  Spans come by
    start, then kind.  Null and empty texts have none; repeated rows are searched
    each; an empty table gives no rows.
    """
    names = [*PATTERNS, MODEL_KIND]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows, _, _ in chunks(batch)):
            spans, candidates, places = [], [], []
            for k, value in enumerate(rows.column("text")):
                text = value.as_py() or ""
                own = base_spans(text)
                spans.append(own)
                for start, end, _ in other_candidates(text, own):
                    candidates.append(windows(text, start, end))
                    places.append((k, (start, len(PATTERNS), end)))
            for (k, span), score in zip(places, network.best_scores(candidates)):
                if score >= network.threshold:
                    spans[k].append(span)
            out = [[{"kind": names[kind], "start": s, "end": e} for s, kind, e in sorted(own)] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def scan_secrets_job(spark: SparkSession, data_root: str) -> DataFrame:
    """Secrets in all documents: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, data_root, "documents")
    found = find_secrets(docs, train_network(docs))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != MODEL_KIND)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(line(base), 256).alias("base_sha256"),
                        line(F.col("spans")).alias("spans"))
