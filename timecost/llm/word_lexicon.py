"""Word-level BPE encoding and decoding with a transducer of frequent words.

The corpus' most frequent words are compiled, with their token ids, into a minimal acyclic transducer: words
share prefixes and suffixes, and the numbers on the path of a word add up to its place in the id table.  Each
Python worker maps the compiled file into memory and walks it for all distinct words of a slice at once.
Words that it doesn't hold are merged exactly by the vocabulary's merge ranks, so the lexicon only saves time
and never changes a result.

Results equal those of the vocabulary's own tokenizer without added special tokens.

Edge cases: null, empty and blank texts have no tokens and decode to an empty text; special tokens written out
in a text become their ids; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import json
import mmap
import os
import tempfile
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.llm.words import SPACES, Texts, runs, slices
from timecost.session import stage

#: Words in the lexicon.
LEXICON_WORDS = 20_000
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
_BLANKS = regex.compile(r"[\x20\x09-\x0D]+")
_FAR = np.int64(1 << 40)
#: Texts are worked on in slices of so many bytes, as encoding and decoding run side by side.
SLICE = 4 << 20
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[SPACES] = _SPACE
_KINDS[[*range(65, 91), *range(97, 123), *range(0xC0, 256)]] = _LETTER
_KINDS[48:58] = _DIGIT


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Vocabulary:
    """Token strings, merges and special tokens of a word-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for token, i in (ids | self.special).items():
            self.tokens[i] = token
        # Byte-level vocabularies write a byte as itself where it prints and else as the next free letter from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in printable)}
        self.inner = np.array([ids[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([ids[letters[b] + WORD_END] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        keys = np.array([ids[a] << 20 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def split(self, chunk: str) -> list[str | int]:
        """Normalised words, and ids of special tokens, of a text without ASCII white space."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        out: list[str | int] = []
        for part in self.specials.split(chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                out.append(self.special[part])
            else:  # letter by letter, sigma has one lower-case form
                out += WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has: the best-ranked pair of every word is merged until none is left."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inner[data]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [], []
        while len(ids):
            key = (ids[:-1] << 20) | ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.append(np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], _FAR), _FAR)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            over = best == _FAR
            done_ids.append(ids[over])
            done_words.append(word[over])
            hit = (rank == best) & ~over
            place = np.flatnonzero(hit)
            if len(place):  # of pairs that overlap (a a a), every other one from the left
                run = np.cumsum(np.concatenate([[True], np.diff(place) > 1]))
                place = place[(np.arange(len(place)) - np.searchsorted(run, run)) % 2 == 0]
                ids[place] = self.merged[rank[place]]
            keep = ~over
            keep[place + 1] = False
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate(done_ids or [ids]), np.concatenate(done_words or [word])
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def find_words(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Codes of all words in order, how many each text has, and the distinct words they stand for.

    ASCII and the accented letters of Latin-1 are split by kind of byte, for all texts at once.  Texts with other
    characters, apostrophes or special tokens are split by the vocabulary's own pattern.  Codes from the number of
    distinct words on stand for special tokens.
    """
    texts = Texts.of(column, lower=True)
    data = texts.data.copy()
    lead = data == 0xC3
    second = np.concatenate([[False], lead[:-1]]) if len(data) else lead
    data[second & (data < 0x9F) & (data != 0x97)] += 0x20
    hard = ((data >= 0x80) & ~lead & ~second) | (second & ((data == 0x97) | (data == 0xB7))) | (data == ord("'"))
    hard[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    kind = _KINDS[data]
    kind[second] = _LETTER

    opens = np.ones(len(data) + 1, bool)
    opens[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    opens[texts.offsets] = True
    bounds = np.flatnonzero(opens)
    is_word = kind[bounds[:-1]] != _SPACE
    starts, ends = bounds[:-1][is_word], bounds[1:][is_word]
    coded = Texts(data, texts.offsets).strings(starts, ends)
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.binary()).to_pylist()
    of_text = np.searchsorted(starts, texts.offsets)
    counts = np.diff(of_text)

    if len(rare := np.unique(np.searchsorted(texts.offsets, np.flatnonzero(hard), side="right") - 1)):
        said = [[w for chunk in _BLANKS.split(column[i].as_py()) for w in vocabulary.split(chunk)] for i in rare.tolist()]
        place = {w: i for i, w in enumerate(distinct)}
        for word in (w.encode() for words in said for w in words if isinstance(w, str)):
            place.setdefault(word, len(place))
        distinct = list(place)
        special = {i: len(distinct) + k for k, i in enumerate(vocabulary.special.values())}
        by_text = np.split(codes, of_text[1:-1])
        for i, words in zip(rare.tolist(), said):
            by_text[i] = np.array([place[w.encode()] if isinstance(w, str) else special[w] for w in words], np.int64)
            counts[i] = len(words)
        codes = np.concatenate(by_text)
    return codes, counts, distinct


@lru_cache(maxsize=1)
def load(path: str) -> Vocabulary:
    return Vocabulary(path)


def compile_lexicon(words: list[bytes], vocabulary: Vocabulary) -> bytes:
    """A minimal acyclic transducer over ``words`` and their ids, as one block of 32-bit integers.

    Layout: number of letters, states and words; the class of each byte; per state and class the next state and
    the number to add; whether a word ends at the state; where each word's ids start; the ids.
    """
    words = sorted(set(words) - {b""})
    letters = sorted({b for w in words for b in w})
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    below: list[int] = []  # words that can be completed from a state

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        shape = (final, *edges)
        if shape not in known:
            known[shape] = len(states)
            states.append(shape)
            below.append(final + sum(below[target] for _, target in edges))
        return known[shape]

    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]  # the states along the latest word, still open
    previous = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([word, previous]))
        while len(path) > common + 1:
            target = settle(*path.pop())
            path[-1][1].append((previous[len(path) - 1], target))
        path += [(False, []) for _ in range(len(word) - common)]
        if word:
            path[-1] = (True, path[-1][1])
        previous = word
    root = settle(*path[0])

    classes = np.zeros(256, np.int32)
    classes[letters] = np.arange(1, len(letters) + 1)
    n = len(states) + 1  # the last state has no way out
    step, add = np.full((n, len(letters) + 1), n - 1, np.int32), np.zeros((n, len(letters) + 1), np.int32)
    final = np.zeros(n, np.int32)
    for i, (ends, *edges) in enumerate(states):
        final[i], total = ends, int(ends)
        for letter, target in edges:
            step[i, classes[letter]], add[i, classes[letter]] = target, total
            total += below[target]
    ids, counts = vocabulary.merge(words)
    starts = np.concatenate([[0], np.cumsum(counts)])
    head = [len(letters) + 1, n, len(words), root]
    return b"".join(np.asarray(x, np.int32).tobytes() for x in (head, classes, step, add, final, starts, ids))


class Lexicon:
    """A compiled lexicon, mapped into memory from a file of this process."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(compiled)
            f.flush()
            block = np.frombuffer(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), np.int32)
        width, n, n_words, self.root = block[:4].tolist()
        cuts = np.cumsum([4, 256, n * width, n * width, n, n_words + 1])
        _, self.classes, step, add, self.final, self.starts, self.ids = np.split(block, cuts)
        self.step, self.add = step.reshape(n, width), add.reshape(n, width)

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the id table, or -1."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = self.classes[np.frombuffer(b"".join(words), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        live, k = np.flatnonzero(sizes > 0), 0
        while len(live):
            letter = data[starts[live] + k]
            place[live] += self.add[state[live], letter]
            state[live] = self.step[state[live], letter]
            k += 1
            live = live[(sizes[live] > k) & (state[live] != len(self.final) - 1)]
        finished = self.final[state] == 1
        return np.where(finished, place, -1)


@lru_cache(maxsize=1)
def _mapped(compiled: bytes) -> Lexicon:
    return Lexicon(compiled)


def frequent_words(documents: DataFrame, vocabulary: str, n: int = LEXICON_WORDS) -> list[bytes]:
    """The ``n`` most frequent normalised words of all texts, counted per slice before they are summed."""
    def run(batches):
        for part in slices(batches, max_bytes=SLICE):
            codes, _, distinct = find_words(part.column("text"), load(vocabulary))
            seen = np.bincount(codes, minlength=len(distinct))[:len(distinct)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct, pa.binary()), pa.array(seen)], ["word", "n"])

    counts = stage(documents.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # Few counts reach the sort: steps of an eighth of a power of two tell from where on the most frequent begin.
    step = F.floor(8 * F.log2("n"))
    enough, least = 0, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        enough, least = enough + row.words, row.step
        if enough >= n:
            break
    return [bytes(r.word) for r in counts.where(step >= least).orderBy(F.desc("n"), "word").limit(n).collect()]


def encode_documents(documents: DataFrame, vocabulary: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """doc_id and ``ids`` (little-endian 32-bit token ids) of each whole text."""
    vocabulary = vocabulary or default_vocabulary()
    compiled = documents.sparkSession.sparkContext.broadcast(compile_lexicon(frequent_words(documents, vocabulary, lexicon_words), load(vocabulary)))

    def run(batches):
        known, lexicon = load(vocabulary), _mapped(compiled.value)
        for part in slices(batches, max_bytes=SLICE):
            codes, counts, distinct = find_words(part.column("text"), known)
            place = lexicon.find(distinct)
            held, unseen = place >= 0, np.flatnonzero(place < 0)
            first, n = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
            first[held] = lexicon.starts[place[held]]
            n[held] = lexicon.starts[place[held] + 1] - first[held]
            merged, n[unseen] = known.merge([distinct[i] for i in unseen.tolist()])
            first[unseen] = len(lexicon.ids) + np.cumsum(n[unseen]) - n[unseen]
            special = np.array(list(known.special.values()), np.int64)
            table = np.concatenate([lexicon.ids, merged, special]).astype("<u4")
            first = np.concatenate([first, len(table) - len(special) + np.arange(len(special))])[codes]
            n = np.concatenate([n, np.ones(len(special), np.int64)])[codes]
            ids = table[np.repeat(first, n) + runs(n)]
            ends = np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(counts)])]
            column = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), column], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the token strings of ``ids`` with a space between them, to doc_id and ids."""
    vocabulary = vocabulary or default_vocabulary()

    def run(batches):
        token = load(vocabulary).tokens.__getitem__
        for part in slices(batches, "ids", SLICE):
            texts = [" ".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")


def run_word_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document under ``tables_dir``."""
    coded = decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
