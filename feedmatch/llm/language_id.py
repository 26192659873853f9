"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a model of character 4-grams, stored as sorted arrays of packed n-grams. Languages
in one script share an alphabet of its most frequent letters; the letters of other scripts are all the same to them.
A text gets the language whose model needs the fewest bits per character for all of it. It
is rejected when even that is far more than such texts usually need.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.shingles import text_chunks
from feedmatch.sources.tables import read_table

ORDER = 4
#: A symbol takes six bits: the space between words, 62 letters of the alphabet, and any other letter.
SYMBOL_BITS = 6
LETTERS, OTHER = 62, 63
DISCOUNT = 0.75
#: About so many texts of each language are drawn at most.
SAMPLE_TEXTS = 2400
#: One in so many of them is not learned from but shows what such texts usually need.
CALIBRATING = 6
#: Texts are rejected beyond so many times the usual deviation from a language's mean.
TOLERANCE = 8.0
CHUNK_BYTES = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def script(letter: str) -> str:
    """The script of a letter, as its Unicode name begins with it."""
    return unicodedata.name(letter, "").partition(" ")[0]


def alphabets(counts: Iterable[tuple[str, str, int]]) -> dict[str, str]:
    """The alphabet of each language, from ``(language, letter, occurrences)``.

    It holds the letters that are most frequent in all languages whose texts are mostly in the same script.
    """
    scripts: dict[str, Counter] = {}
    for lang, letter, n in counts:
        scripts.setdefault(lang, Counter())[script(letter)] += n
    main = {lang: min(of, key=lambda s: (-of[s], s)) for lang, of in scripts.items()}
    letters: dict[str, Counter] = {}
    for lang, letter, n in counts:
        letters.setdefault(main[lang], Counter())[letter] += n
    return {lang: "".join(sorted(letters[of], key=lambda c: (-letters[of][c], c))[:LETTERS]) for lang, of in main.items()}


@lru_cache(maxsize=64)
def _symbols(letters: str) -> np.ndarray:
    """The symbol of each character; the cases of a letter share one."""
    table = np.where(_is_letter(), OTHER, 0).astype(np.uint8)
    for i, c in enumerate(letters, 1):
        table[ord(c)] = i
        if len(c.upper()) == 1:
            table[ord(c.upper())] = i
    return table


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of texts that lie end to end in UTF-8, and where each text begins."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return points, before[offsets]


def grams(data: np.ndarray, offsets: np.ndarray, letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams that end at each symbol of each text, and where each text's begin.

    Everything between two words counts as one space, and spaces precede each text.
    """
    points, begin = _characters(data, offsets)
    symbols = _symbols(letters)[points]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    if len(keep):
        keep[0] = True
        keep[begin[:-1][np.diff(begin) > 0]] = True
    kept = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    begin, symbols = kept[begin], symbols[keep]
    pad = ORDER - 1
    spaced = np.zeros(len(symbols) + pad * len(offsets), np.uint32)
    place = np.arange(len(symbols)) + pad * np.repeat(np.arange(1, len(begin)), np.diff(begin))
    spaced[place] = symbols
    packed = np.zeros(len(symbols), np.uint32)
    for i in range(pad, -1, -1):
        packed = (packed << np.uint32(SYMBOL_BITS)) | spaced[place - i]
    return packed, begin


@dataclass(frozen=True)
class _Order:
    """Sorted n-grams with their discounted probabilities, and their contexts with the rest."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rests: np.ndarray


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated Kneser-Ney model, from the counts of each different 4-gram."""

    orders: list[_Order]

    @classmethod
    def fit(cls, packed: np.ndarray, counts: np.ndarray) -> CharacterModel:
        orders, keys, counts = [], packed.astype(np.uint32), counts.astype(np.float64)
        for n in range(ORDER, 0, -1):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            contexts, which = np.unique(keys >> np.uint32(SYMBOL_BITS), return_inverse=True)
            total, kinds = np.bincount(which, counts), np.bincount(which)
            orders.append(_Order(keys, np.maximum(counts - DISCOUNT, 0) / total[which], contexts, DISCOUNT * kinds / total))
            # Shorter n-grams count once for each different symbol that comes before them.
            keys, counts = np.unique(keys & np.uint32((1 << SYMBOL_BITS * (n - 1)) - 1), return_counts=True)
        return cls(orders[::-1])

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Bits for the last symbol of each 4-gram after the others."""
        chance = np.full(len(packed), 1 / (1 << SYMBOL_BITS))
        for n, order in enumerate(self.orders, 1):
            keys = packed & np.uint32((1 << SYMBOL_BITS * n) - 1)
            place, seen = _at(order.contexts, keys >> np.uint32(SYMBOL_BITS))
            chance = chance * np.where(seen, order.rests[place], 1.0)
            place, seen = _at(order.grams, keys)
            chance += np.where(seen, order.shares[place], 0.0)
        return -np.log2(chance)


@dataclass
class LanguageModels:
    """The models of all languages, and what texts usually need by them.

    ``usual`` holds per language the mean bits per character, their deviation between texts,
    and the deviation that one character would have.
    """

    languages: list[str]
    letters: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    _looked_up: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_looked_up": {}}

    def costs(self, packed: np.ndarray, alphabet: str) -> np.ndarray:
        """Bits by each language of an alphabet; every different n-gram is looked up once."""
        models = [m for m, letters in zip(self.models, self.letters) if letters == alphabet]
        slots, known = self._looked_up.get(alphabet) or (np.full(1 << SYMBOL_BITS * ORDER, -1, np.int32), np.zeros((0, len(models)), np.float32))
        new = np.unique(packed[slots[packed] < 0])
        if len(new):
            slots[new] = len(known) + np.arange(len(new))
            known = np.concatenate([known, np.stack([m.bits(new) for m in models], 1).astype(np.float32)])
        self._looked_up[alphabet] = slots, known
        return known[slots[packed]]

    def identify(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per run of texts: symbols, bits per symbol by the best language, its index, its share."""
        for _, data, offsets in text_chunks(texts, CHUNK_BYTES):
            total = np.zeros((len(offsets) - 1, len(self.models)))
            if not self.models:
                yield (none := total.sum(1)).astype(np.int64), none, none.astype(np.int64) - 1, none
                continue
            for alphabet in dict.fromkeys(self.letters):
                packed, begin = grams(data, offsets, alphabet)
                n = np.diff(begin)
                filled = np.flatnonzero(n > 0)
                if len(filled):
                    own = np.flatnonzero([x == alphabet for x in self.letters])
                    total[np.ix_(filled, own)] = np.add.reduceat(self.costs(packed, alphabet), begin[:-1][filled], axis=0, dtype=np.float64)
            has = np.flatnonzero(np.add.reduceat(np.append(packed & OTHER, 0), np.minimum(begin[:-1], len(packed))) * (n > 0))
            mean = total / np.maximum(n, 1)[:, None]
            best = np.argmin(mean, 1)
            odds = np.exp2((mean.min(1, keepdims=True) - mean) * np.sqrt(np.maximum(n, 1))[:, None])
            letters = np.zeros(len(n), np.int64)
            letters[has] = n[has]
            yield letters, mean.min(1), np.where(letters > 0, best, -1), 1 / odds.sum(1)

    def limits(self, best: np.ndarray, n: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
        """The most bits per character that a text of ``n`` may need in its language."""
        usual = self.usual if len(self.usual) else np.zeros((1, 3))
        mean, between, one = usual[best].T
        return mean + tolerance * np.maximum(between, one / np.sqrt(np.maximum(n, 1)))


def _sample(documents: DataFrame, texts: int) -> DataFrame:
    """About ``texts`` rows of each language, or all if it has fewer, with a number ``turn`` drawn for each."""
    counts = documents.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / (1 << 30) * F.col("count") / texts
    return (documents.join(F.broadcast(counts), "lang").where(draw < 1)
            .select("lang", "text", F.xxhash64("doc_id", "text", F.lit("calibration")).alias("turn")))


def _calibrating(sample: DataFrame) -> DataFrame:
    """``sample`` with ``calibrates``, true for the same share of every language.

    Of two different texts or more, at least one calibrates and one is learned from.
    """
    edges = sample.groupBy("lang").agg(F.percentile_approx("turn", 1 / CALIBRATING, 10_000).alias("edge"), F.max("turn").alias("last"))
    return (sample.join(F.broadcast(edges), "lang")
            .select("lang", "text", ((F.col("turn") <= F.col("edge")) & (F.col("turn") < F.col("last"))).alias("calibrates")))


def learn_languages(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Learns a model of each language in ``documents`` (``doc_id, text, lang``).

    Rows without a language or text are left out. About ``sample_texts`` whole texts of each
    language are drawn by a hash of ``doc_id``. Most are learned from; the others show how many
    bits texts of that language need. A language with a single text is taken to need as many as
    the most demanding of the others. Without any text to learn from there are no languages, and every text is in none.
    """
    sample = _calibrating(_sample(documents.where("lang is not null and text is not null").select("doc_id", "text", "lang"),
                                  sample_texts)).persist()

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                sums = total.setdefault(lang, np.zeros(0x110000, np.int64))
                for _, data, offsets in text_chunks(batch.filter(pa.compute.equal(batch["lang"], lang))["text"], CHUNK_BYTES):
                    seen, counts = np.unique(_characters(data, offsets)[0], return_counts=True)
                    sums[seen] += counts
        for lang, sums in total.items():
            seen = np.flatnonzero(sums * _is_letter())
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                              "letter": pa.array([chr(i) for i in seen], pa.string()), "n": sums[seen]})

    # No more rows than there are letters in each language.
    seen = (sample.select("lang", "text").mapInArrow(letters, "lang string, letter string, n long").groupBy("lang", F.lower("letter").alias("letter"))
            .agg(F.sum("n").alias("n")).where("length(letter) = 1").collect())
    own_letters = alphabets([tuple(r) for r in seen])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch.filter(pa.compute.equal(batch["lang"], lang))["text"]
                for _, data, offsets in text_chunks(texts, CHUNK_BYTES):
                    seen, counts = np.unique(grams(data, offsets, own_letters.get(lang.as_py(), ""))[0], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang.as_py()] * len(seen), pa.string()),
                                                      "gram": pa.array(seen.astype(np.int64)), "n": pa.array(counts)})

    counted = (sample.where("not calibrates").select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    table = {c: counted[c].to_numpy() for c in ("lang", "gram", "n")}
    languages = sorted(set(table["lang"]))
    models = LanguageModels(languages, [own_letters.get(x, "") for x in languages], [CharacterModel.fit(table["gram"][of], table["n"][of])
                                                  for of in (table["lang"] == x for x in languages)],
                            np.zeros((len(languages), 3)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, at = pa.compute.index_in(batch["lang"], pa.array(languages, pa.string())).fill_null(-2).to_numpy(zero_copy_only=False), 0
            for n, bits, best, _ in models.identify(batch["text"]):
                right = best == own[at:at + len(n)]
                yield pa.RecordBatch.from_pydict({"n": n[right], "bits": bits[right], "best": best[right]})
                at += len(n)

    power = lambda k: F.avg(F.col("n") * F.pow("bits", F.lit(k))).alias(f"power_{k}")
    usual = (sample.where("calibrates").select("lang", "text").mapInArrow(measure, "n long, bits double, best long")
             .groupBy("best").agg(F.count("*").alias("texts"), F.avg("bits").alias("mean"), F.var_pop("bits").alias("between"),
                                  *map(power, range(3))).collect())
    sample.unpersist()
    # A few texts say little about deviations, so no language has less than the average one.
    between = sum(r.texts * r.between for r in usual) / max(1, sum(r.texts for r in usual))
    models.usual[:] = SYMBOL_BITS, 0, 1
    for r in usual:
        one = max(0.0, r.power_2 - 2 * r.mean * r.power_1 + r.mean ** 2 * r.power_0) ** 0.5
        models.usual[r.best] = r.mean, max(r.between, between) ** 0.5, max(one, 1.0)
    if usual:
        known = [r.best for r in usual]
        models.usual[np.setdiff1d(np.arange(len(languages)), known)] = models.usual[known].max(0)
    return models


def identified(documents: DataFrame, models: LanguageModels, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``documents`` (``doc_id, text``).

    ``lang_pred`` is ``und`` for a text without letters or null, with score 0. ``score``, from
    0 to 1, compares the best language with the others. ``accepted`` is false for ``und`` and
    for texts unlike any learned language. Other columns are ignored.
    """
    names = np.array([*models.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n, bits, best, score in models.identify(batch["text"]):
                found = best >= 0
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(n)), pa.array(names[best], pa.string()),
                     pa.array(np.where(found, score, 0.0)), pa.array(found & (bits <= models.limits(best, n, tolerance)))],
                    ["doc_id", "lang_pred", "score", "accepted"])
                at += len(n)

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean"))


def known_languages(documents: DataFrame, models: LanguageModels, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows of ``documents`` that are accepted, whole, with ``lang`` as identified."""
    names = np.array([*models.languages, UNKNOWN], object)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(best, (best >= 0) & (bits <= models.limits(best, n, tolerance)))
                     for n, bits, best, _ in models.identify(batch["text"])]
            if found:
                best, accepted = map(np.concatenate, zip(*found))
                langs = pa.array(names[best], pa.string())
                at = batch.schema.get_field_index("lang")
                yield batch.set_column(at, batch.schema.field(at), langs.cast(batch.schema.field(at).type)).filter(pa.array(accepted))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all stored documents, by models of those that are not held out."""
    documents = read_table(spark, folder, "documents")
    found = identified(documents, learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
