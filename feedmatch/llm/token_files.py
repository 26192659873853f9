"""Tokenising whole texts and storing the ids as packed binary files.

A file is a sequence of pages, each of whole documents in ascending order of their ids.
A page holds little-endian 64-bit values throughout:

* its length in bytes, and its numbers of documents, ids and blocks,
* per document its ``doc_id`` and its number of ids,
* per block its number of words,
* the words (see :mod:`feedmatch.llm.simple8b`),

and the eight bytes of ``PAGE_END`` follow it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmatch.llm import simple8b
from feedmatch.llm.shingles import text_chunks
from feedmatch.session import work_dir
from feedmatch.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
PAGE_END = "END-PAGE"
#: Bytes of text that are tokenised and stored together.
PAGE_BYTES = 1 << 23
#: Words whose ids a worker remembers.
CACHED_WORDS = 300_000
#: Stands for a null id.
NO_ID = -(1 << 63)

_LETTERS = re.compile("[ ]?(?:[A-Za-z]|\u00c3[\u0080-\u0096\u0098-\u00b6\u00b8-\u00bf])+")


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = {t.content: [i] for i, t in tokenizer.get_added_tokens_decoder().items()}
    longest_first = sorted((re.escape(x.encode()) for x in added), key=len, reverse=True)
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in kept}
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    return tokenizer, letters, dict(added), added, re.compile(b"|".join(longest_first) or b"(?!)")


def _added_tokens(data: np.ndarray, offsets: np.ndarray, added: re.Pattern) -> list[tuple[int, int]]:
    """Where the tokenizer's added tokens begin and end, each within one text."""
    raw = data.tobytes()
    if not added.search(raw):
        return []
    return [m.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in added.finditer(raw, a, b)]


def _pieces(data: np.ndarray, offsets: np.ndarray, added: re.Pattern) -> np.ndarray:
    """Cuts where the tokenizer always cuts too, so that equal pieces have equal ids.

    These lie before white space and before ASCII punctuation that follows a letter, where
    the character before is certain not to be a space of any kind, and around added tokens.
    """
    kind = np.zeros(256, np.uint8)
    kind[33:127] = 2
    kind[[*range(65, 91), *range(97, 123)]] = 3
    kind[[9, 10, 11, 12, 13, 32]] = 1
    kinds = kind[data]
    latin = np.zeros(len(data), bool)
    latin[1:] = data[:-1] == 0xC3
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((kinds[1:] == 1) & ((kinds[:-1] >= 2) | latin[:-1])) | ((kinds[1:] == 2) & (kinds[:-1] == 3))
    for begin, end in _added_tokens(data, offsets, added):
        cut[begin:end] = False
        cut[[begin, end]] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


def _piece_ids(pieces: list[str], path: str) -> list[list[int]]:
    tokenizer, letters, known, added, _ = _tokenizer(path)
    if len(known) > CACHED_WORDS:
        known.clear()
        known.update(added)
    found, rest = list(map(known.get, pieces)), []
    for i, piece in enumerate(pieces):
        if found[i] is None:
            if piece.isascii() and piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                word = piece.replace(" ", letters[32])
            elif _LETTERS.fullmatch(raw := piece.encode().decode("latin-1")):
                word = raw.translate(letters)
            else:
                rest.append(i)
                continue
            # One word for the tokenizer: its model alone decides.
            found[i] = known[piece] = [t.id for t in tokenizer.model.tokenize(word)]
    for i, ids in zip(rest, tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
        found[i] = known[pieces[i]] = ids.ids
    return found


def encode_texts(texts: pa.Array, path: str, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` end to end, and the number of each; null counts as empty.

    ``path`` names the vocabulary of a byte-level tokenizer. Texts are cut into words, each
    different word is tokenised once, and its ids are copied to wherever it stands. The
    tokenizer's added tokens, such as ``<|endoftext|>``, keep their own ids.
    """
    all_ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_chunks(texts, PAGE_BYTES):
        cuts = _pieces(data, offsets, _tokenizer(path)[-1])
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        known = _piece_ids(words.dictionary.to_pylist(), path)
        many = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter(chain.from_iterable(known), np.uint32, many.sum())
        which = words.indices.to_numpy()
        count = many[which]
        start, stands = np.cumsum(many) - many, np.cumsum(count)
        ends = end_id is not None
        of_text = np.append(0, stands)[np.searchsorted(cuts, offsets)]
        text = np.searchsorted(offsets[1:], cuts[:-1], "right") if ends else np.zeros(len(count), np.int64)
        out = np.full(int(count.sum()) + ends * (len(offsets) - 1), end_id or 0, np.uint32)
        place = np.arange(count.sum()) - np.repeat(stands - count, count)
        out[np.arange(count.sum()) + np.repeat(text, count)] = flat[np.repeat(start[which], count) + place]
        all_ids.append(out)
        lengths.append(np.diff(of_text) + ends)
    return np.concatenate(all_ids), np.concatenate(lengths)


def _page(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    words, counts = simple8b.encode(ids)
    head = np.array([8 * (4 + 2 * len(doc_ids) + len(counts) + len(words)), len(doc_ids), len(ids), len(counts)])
    return b"".join(x.astype("<u8" if x is words else "<i8").tobytes() for x in (head, doc_ids, lengths, counts, words))


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int | None = END_ID) -> None:
    """Tokenises ``documents`` (``doc_id, text``) into files at ``path``, in order of ``doc_id``.

    The files' names sort in the same order. A null text counts as empty, a null ``doc_id``
    comes first; rows that repeat an id are all written, in order of their text.
    """
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"], PAGE_BYTES):
                n = len(offsets) - 1
                ids, lengths = encode_texts(batch["text"].slice(first, n), vocabulary, end_id)
                doc_ids = batch["doc_id"].slice(first, n).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"page": pa.array([_page(doc_ids, lengths, ids)], pa.binary())})

    (documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pages, "page binary").select(F.col("page").cast("string"))
     .write.option("lineSep", PAGE_END).text(path))


def read_pages(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per page of a file's ``content``: document ids, their numbers of ids, and all ids."""
    at = 0
    while at < len(content):
        size, documents, n, blocks = np.frombuffer(content, "<i8", 4, at).tolist()
        values = np.frombuffer(content, "<i8", size // 8 - 4, at + 32)
        doc_ids, lengths, counts, words = np.split(values, np.cumsum([documents, documents, blocks]))
        yield doc_ids, lengths, simple8b.decode(words.view(np.uint64), counts, n)
        at += size + len(PAGE_END)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of
    its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                before = 0
                for doc_ids, lengths, ids in read_pages(memoryview(content.as_buffer())):
                    ends = np.cumsum(lengths)
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "path": pa.array([name.as_py()] * len(doc_ids), pa.string()), "doc_id": pa.array(doc_ids),
                        "before": pa.array(before + ends - lengths), "n_tokens": pa.array(lengths),
                        "ids_crc32": pa.array(sums, pa.int64())})
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = files.mapInArrow(read, "path string, doc_id long, before long, n_tokens long, ids_crc32 long")
    sizes = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"))
    order = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("offset"))
    return (rows.join(F.broadcast(starts), "path")
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("offset") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenises all stored documents into files, and lists what the files hold."""
    return token_table(read_table(spark, folder, "documents"))


def token_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes ``documents`` to new token files and returns their index."""
    spark = documents.sparkSession
    path = work_dir(spark, "token-files")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(documents, path, vocabulary)
    return token_file_index(spark, path)
