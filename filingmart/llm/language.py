"""Identify the language of texts with character language models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmart.llm.common import chunks, mixed, read, stored

#: Three-character sequences, about, that are sent to executors at a time; larger models go in several parts.
PART_GRAMS = 4_000_000
#: Parts of the labelled texts (ten at most), each measured by models of the others to set the rejection thresholds.
FOLDS = 4
#: Share of texts in a model's own language that its threshold accepts.
ACCEPTED = 0.995
UNDETERMINED = "und"

_LOW = np.uint64(0xFFFF)


class Letters:
    """Texts as numbers: lower-case letters, and one space for anything between them."""

    def __init__(self):
        low = (chr(i).lower()[0] if chr(i).isalpha() else " " for i in range(0x110000))
        self.table = np.minimum(np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF).astype(np.uint64)

    def grams(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All three-character sequences, the text each comes from, and each text's number of letters."""
        texts = [t or "" for t in texts]
        points = np.frombuffer(("\0\0" + "\0\0".join(texts) + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0] + [len(t) + 2 for t in texts])
        codes = self.table[points]
        edge = np.zeros(len(codes), bool)
        edge[starts] = edge[starts + 1] = True
        blank = codes == 32
        keep = edge | ~blank | ~np.concatenate(([True], blank[:-1]))
        owner = np.repeat(np.arange(len(texts) + 1), np.diff(np.append(starts, len(codes))))[keep]
        codes, edge = codes[keep], edge[keep]
        grams = codes[:-2] << np.uint64(32) | codes[1:-1] << np.uint64(16) | codes[2:]
        inside = ~edge[2:]
        letters = np.bincount(owner, codes != 32, len(texts) + 1)[:-1].astype(np.int64)
        return grams[inside], owner[2:][inside], letters


def count_grams(texts: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each three-character sequence occurs in the texts of ``(text, lang)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            for rows, _, _ in chunks(batch):
                names = rows.column("lang").dictionary_encode()
                grams, owner, _ = letters.grams(rows.column("text").to_pylist())
                tags = names.indices.to_numpy().astype(np.uint64)[owner]
                keys, n = np.unique(grams | tags << np.uint64(48), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array((keys >> np.uint64(48)).astype(np.int64))),
                     pa.array((keys & np.uint64(0xFFFFFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    return texts.select("text", "lang").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


class Table:
    """Values by key in two arrays sorted by the keys' hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mixed(keys)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (zero without one), and which keys have one."""
        if not len(self.hashes):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        hashes = mixed(keys)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return np.where(found, self.values[at], 0), found


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, place, np.bincount(place, values, len(distinct))


class KneserNey:
    """Interpolated Kneser-Ney model of one language over three-character sequences.

    The highest order counts occurrences, lower orders count the different
    characters a sequence follows.  Each order gives up a discount of every count
    to the next lower one.

    ``grams`` may be a part of the language's sequences, if it has all those with
    the same middle character; the model then holds for these.  ``letters`` are
    all last characters with the number of different ones before them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, letters: np.ndarray, before: np.ndarray,
                 discounts: list[float], floor: float):
        pairs, _, after = _sums(grams & np.uint64(0xFFFFFFFF), np.ones(len(grams)))
        self.floor = floor
        self.orders: list[tuple[Table, Table]] = []
        lower = lambda keys: np.full(len(keys), self.floor)
        orders = (letters, before.astype(float)), (pairs, after), (grams, counts.astype(float))
        for (keys, n), discount in zip(orders, discounts, strict=True):
            contexts, place, total = _sums(keys >> np.uint64(16), n)
            left = discount * np.bincount(place, minlength=len(total)) / total
            chance = np.maximum(n - discount, 0) / total[place] + left[place] * lower(keys)
            self.orders.append((Table(keys, chance), Table(contexts, left)))
            lower = lambda keys, level=len(self.orders): self.chance(keys, level)

    def chance(self, keys: np.ndarray, level: int = 3) -> np.ndarray:
        """Probability of each key's last character after those before it."""
        if not level:
            return np.full(len(keys), self.floor)
        keys = keys & np.uint64((1 << 16 * level) - 1)
        chances, left = self.orders[level - 1]
        value, found = chances.get(keys)
        rest = keys[~found]
        if len(rest):
            share, known = left.get(rest >> np.uint64(16))
            value[~found] = np.where(known, share, 1) * self.chance(rest, level - 1)
        return value


class ModelPart:
    """The models of all languages for sequences whose middle character falls into one part of ``parts``."""

    def __init__(self, models: list[KneserNey], number: int, parts: int):
        self.models, self.number, self.parts = models, number, parts

    def bits(self, letters: Letters, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the bits of this part's sequences under each model, all its sequences, and its letters."""
        grams, owner, length = letters.grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        if self.parts > 1:
            own = (grams >> np.uint64(16) & _LOW) % np.uint64(self.parts) == self.number
            grams, owner = grams[own], owner[own]
        distinct, place = np.unique(grams, return_inverse=True)
        bits = [np.bincount(owner, -np.log2(m.chance(distinct))[place], len(texts)) for m in self.models]
        return np.array(bits).reshape(len(self.models), len(texts)).T, total, length


class LanguageModels:
    """A model per language, from all its counts, and the cross-entropy up to which each accepts a text.

    The counts stay in their table.  Only what the orders share comes to the driver
    at once: last characters and discounts, estimated from how many counts are one
    and two.
    """

    def __init__(self, counts: DataFrame):
        few = lambda n, k: F.count_if(F.col(n) == k)
        pairs = counts.groupBy("lang", F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF)).alias("pair")).agg(
            F.count("*").alias("after"), few("n", 1).alias("ones"), few("n", 2).alias("twos"))
        table = pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit(0xFFFF)).alias("letter")).agg(
            F.count("*").alias("before"), few("after", 1).alias("pair_ones"), few("after", 2).alias("pair_twos"),
            F.sum("ones").alias("ones"), F.sum("twos").alias("twos"), F.sum("after").alias("grams")).toArrow()
        self.counts = counts
        self.names = sorted(set(table["lang"].to_pylist()))
        lang, column = self._numbers(table["lang"]), {c: table[c].to_numpy() for c in table.column_names[1:]}
        self.parts = max(1, -(-int(column["grams"].sum()) // PART_GRAMS))
        self.floor = 1 / (len(np.unique(column["letter"])) + 1)
        self.shared = []
        for k in range(len(self.names)):
            own = {c: values[lang == k] for c, values in column.items()}
            seen = (((own["before"] == 1).sum(), (own["before"] == 2).sum()), (own["pair_ones"].sum(), own["pair_twos"].sum()),
                    (own["ones"].sum(), own["twos"].sum()))
            discounts = [min(0.9, max(0.1, ones / max(1, ones + 2 * twos))) for ones, twos in seen]
            self.shared.append((own["letter"].astype(np.uint64), own["before"], discounts, self.floor))
        self.limits = np.full(len(self.names), np.inf)

    def _numbers(self, lang: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(lang, value_set=pa.array(self.names, pa.string())).to_numpy()

    def part(self, number: int) -> ModelPart:
        middle = F.shiftright("gram", 16).bitwiseAND(F.lit(0xFFFF))
        table = self.counts.where(middle % self.parts == number).select("lang", "gram", "n").toArrow()
        lang, grams, n = self._numbers(table["lang"]), table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()
        return ModelPart([KneserNey(grams[lang == k], n[lang == k], *shared) for k, shared in enumerate(self.shared)],
                         number, self.parts)


def _bits_by_part(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """``(doc_id, bits, total, length)`` of every text, from one pass over the texts for each part of the models.

    ``bits`` has those of all languages for the first part, then for the next.
    """
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def one(part: ModelPart) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            letters = Letters()
            for batch in batches:
                for rows, _, _ in chunks(batch):
                    bits, total, length = part.bits(letters, rows.column("text").to_pylist())
                    yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), pa.array(list(bits), pa.list_(pa.float64())),
                                                      pa.array(total), pa.array(length)], ["row", "doc_id", "bits", "total", "length"])

        found = texts.mapInArrow(run, f"row long, doc_id {kind}, bits array<double>, total long, length long")
        return stored(found.withColumn("part", F.lit(part.number)))

    passes = reduce(DataFrame.unionAll, (one(models.part(k)) for k in range(models.parts)))
    in_order = F.array_sort(F.collect_list(F.struct("part", "bits")))
    return passes.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(F.transform(in_order, lambda x: x["bits"])).alias("bits"),
                                     F.first("total").alias("total"), F.first("length").alias("length")).drop("row")


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``(doc_id, lang_pred, score, cross_entropy, rejected)`` of every document, from its whole text.

    The language is the one whose model needs the fewest bits per character.
    ``score`` is its share among all models for twenty characters at these rates.
    ``rejected`` marks texts that need more bits than the model's own language
    does: they are probably in none of the languages.

    Texts without a letter, null and empty ones included, are ``und`` with score
    zero, and so is every text when there is no model.
    """
    names, limits, parts = np.array([*models.names, UNDETERMINED], object), np.append(models.limits, 0), models.parts

    def judged(ids: pa.Array, bits: np.ndarray, total: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
        some = (length > 0) & (len(names) > 1)
        bits = bits.T / np.maximum(total, 1) if len(names) > 1 else np.zeros((1, len(ids)))
        best, least = bits.argmin(axis=0), bits.min(axis=0)
        score = np.where(some, 1 / np.exp2(20 * (least - bits)).sum(axis=0), 0)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(names[np.where(some, best, -1)], pa.string()), pa.array(score),
             pa.array(least, mask=~some), pa.array(~some | (least > limits[best]))],
            ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    texts = docs.select("doc_id", F.col("text").cast("string"))
    if parts == 1:
        part = models.part(0)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            letters = Letters()
            for batch in batches:
                for rows, _, _ in chunks(batch):
                    yield judged(rows.column(0), *part.bits(letters, rows.column("text").to_pylist()))
    else:
        texts = _bits_by_part(texts, models)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = batch.column("bits").flatten().to_numpy().reshape(len(batch), parts, -1).sum(axis=1)
                yield judged(batch.column("doc_id"), bits, batch.column("total").to_numpy(), batch.column("length").to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, cross_entropy double, rejected boolean")


def train(labelled: DataFrame) -> LanguageModels:
    """Fit a model per language on all texts of ``(doc_id, text, lang)``; rows without text or ``lang`` are left out.

    Counts cover every text, and the models keep all of them.  Rejection thresholds
    cover every text too: each is measured by models of the other folds, which have
    not seen it.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    by_fold = stored(count_grams(labelled.withColumn("lang", F.concat("fold", "lang"))).select(
        F.substring("lang", 1, 1).cast("int").alias("fold"), F.expr("substring(lang, 2)").alias("lang"), "gram", "n"))
    fitted = lambda counts: LanguageModels(stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))))
    models = fitted(by_fold)
    scored = reduce(DataFrame.unionAll, (
        identify(labelled.where(F.col("fold") == k).select(F.col("lang").alias("doc_id"), "text"), fitted(by_fold.where(F.col("fold") != k)))
        for k in range(FOLDS)))
    limits = {r.lang: r.limit for r in scored.where("score > 0").groupBy(F.col("doc_id").alias("lang")).agg(
        F.percentile_approx("cross_entropy", F.lit(ACCEPTED)).alias("limit")).collect()}
    models.limits = np.array([limits.get(name, np.inf) for name in models.names])
    return models


def identify_languages_job(spark: SparkSession, data_root: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    docs = read(spark, data_root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
