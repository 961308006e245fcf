"""Log-probabilities of documents under a hierarchical Pitman-Yor model of words and the word before them.

A restaurant seats the words that follow one class of words in one language; a class is a hash of the preceding
word.  Customers who open a new table there are customers of their language's restaurant, those who open one there
are customers of the root that all languages share, and the root draws words from the uniform base.  Gibbs sweeps
draw the seating of each word anew, given how full all restaurants are, and the predictive probabilities are averaged
over several seatings.

Work is dealt by word, so all restaurants' tables for a word are in one task.  Only the restaurants' totals pass the
driver: ``CONTEXTS`` numbers for each language at most, whatever the size of the corpus.  A slice of texts asks for each
of its distinct pairs once and gets an answer in the order of its questions.  Counts are merged in shares of
the slices first, so a word that stands in every slice doesn't fill one task.

Edge cases: a null, empty or blank text is just its end token; a null language is a language of its own; words
never seen in training get the base's share; with no training text at all every token is equally likely.
"""

from __future__ import annotations

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from timecost.llm.words import Texts, Words, hash_strings, slices
from timecost.session import stage

END = np.uint64(0x5EED0FE4D0C5)
SMOOTHING = 0.1  # of the base score
STRENGTH = 1.0
#: Classes of preceding words in each language. Frequent words mostly have one of their own.
CONTEXTS = 1 << 14
#: Sweeps that settle the totals, and seatings that are averaged afterwards.
SETTLE, SAMPLES = 2, 3
#: Bytes of text whose pairs a bucket of words holds on average, and whose questions are merged at once.
BUCKET_BYTES, SHARE_BYTES = 16 << 20, 8 << 30
#: Answers are logarithms in steps of this fraction.
STEPS = 2048

PAIRS = "langs array<string>, words binary, lang binary, pairs binary, contexts binary, counts binary"
PAIR_COLUMNS = ["langs", "words", "lang", "pairs", "contexts", "counts"]


def is_held_out(doc_id: Column) -> Column:
    """A fixed tenth of the documents, by the checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0


def _pack(numbers: np.ndarray) -> bytes:
    """Integers with their lowest bytes first, then the next ones and so on: mostly zeros, which compress well."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _ask(documents: DataFrame, buckets: int, shares: int) -> DataFrame:
    """Two kinds of rows: of each text its tokens as places among its slice's questions, and the questions by bucket.

    A question is a word of a language after a class of words, with its count in training texts.
    """
    id_type = to_arrow_type(documents.schema["doc_id"].dataType)
    kinds = {"piece": pa.int64(), "share": pa.int64(), "doc_id": id_type, "held_out": pa.bool_(), "width": pa.int64(), "tokens": pa.binary(),
             "bucket": pa.int64(), "first": pa.int64(), "langs": pa.list_(pa.string()), **{k: pa.binary() for k in PAIR_COLUMNS[1:]}}

    def rows(n: int, **given) -> pa.RecordBatch:
        columns = [given[k] if isinstance(given.get(k), pa.Array) else pa.array(given[k], kind) if k in given else pa.nulls(n, kind) for k, kind in kinds.items()]
        return pa.RecordBatch.from_arrays(columns, list(kinds))

    def run(batches):
        for part in slices(batches):
            piece = secrets.randbits(62)
            words = Words.of(Texts.of(part.column("text"), lower=True))
            langs = part.column("lang").dictionary_encode(null_encoding="encode")
            lang, names = langs.indices.to_numpy(zero_copy_only=False), langs.dictionary.to_pylist()
            vocabulary = np.append(hash_strings(words.vocabulary), END)
            order = np.lexsort((vocabulary, vocabulary % np.uint64(buckets)))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            counts = words.counts + 1
            codes = np.insert(words.codes, words.bounds[1:], len(order) - 1)
            # Columns of a number per token are large: words aren't needed any more, and the key is built in place.
            del words
            key = place[codes]
            key *= len(names)
            key += np.repeat(lang, counts)
            key *= CONTEXTS
            key += (vocabulary >> np.uint64(40)).astype("<u2")[np.roll(codes, 1)] % CONTEXTS  # each text follows an end
            del codes
            asked, tokens = np.unique(key, return_inverse=True)
            del key
            tokens = tokens.astype("<i4")
            learn = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), counts)
            n = np.bincount(tokens[learn], minlength=len(asked))

            width = 3 if len(asked) < 1 << 24 else 4
            raw = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 4)[:, :width])
            bounds = width * np.concatenate([[0], np.cumsum(counts)])
            texts = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)])
            yield rows(part.num_rows, piece=[piece] * part.num_rows, doc_id=part.column("doc_id"), held_out=part.column("held_out"),
                       width=[width] * part.num_rows, tokens=texts)

            entry = asked // CONTEXTS
            head = np.flatnonzero(np.diff(entry, prepend=-1))  # first pair of each word of a language
            entry, pairs, context = entry[head], np.diff(head, append=len(asked)), (asked % CONTEXTS).astype("<u2")
            word, of = vocabulary[order][entry // len(names)], entry % len(names)
            bucket = (word % np.uint64(buckets)).astype(np.int64)
            cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
            first = np.append(head, len(asked))[cuts]
            inside = list(zip(first[:-1].tolist(), first[1:].tolist()))
            yield rows(len(spans), piece=[piece] * len(spans), share=[piece % shares] * len(spans), bucket=bucket[cuts[:-1]], first=first[:-1], langs=[names] * len(spans),
                       words=[word[a:b].tobytes() for a, b in spans], lang=[_pack(of[a:b]) for a, b in spans], pairs=[_pack(pairs[a:b]) for a, b in spans],
                       contexts=[context[a:b].tobytes() for a, b in inside], counts=[_pack(n[a:b]) for a, b in inside])

    kind = documents.schema["doc_id"].dataType.simpleString()
    known = documents.select("doc_id", "text", F.col("lang").cast("string"), is_held_out(F.col("doc_id")).alias("held_out"))
    return known.mapInArrow(run, f"piece long, share long, doc_id {kind}, held_out boolean, width long, tokens binary, bucket long, first long, {PAIRS}")


class Pairs:
    """Distinct words of a bucket, their languages and the contexts they stand in, from rows of questions.

    ``word`` and ``lang`` are those of an entry (a word of a language), ``entry``, ``context`` and the count ``n`` those
    of a pair.  ``asked_pair`` and ``asked_entry`` lead from the rows' own order to these.
    """

    def __init__(self, rows: list[dict], counted: int | None = None):
        self.langs = sorted({x for r in rows for x in r["langs"]}, key=lambda x: (x is not None, x))
        code = {x: i for i, x in enumerate(self.langs)}
        lang = np.concatenate([np.array([code[x] for x in r["langs"]])[_unpack(r["lang"])] for r in rows])
        words, word = np.unique(np.frombuffer(b"".join(r["words"] for r in rows), np.uint64), return_inverse=True)
        entries, self.asked_entry = np.unique(word * len(code) + lang, return_inverse=True)
        self.words, self.word, self.lang = words, entries // len(code), entries % len(code)
        of = np.repeat(self.asked_entry, np.concatenate([_unpack(r["pairs"]) for r in rows]))
        context = np.frombuffer(b"".join(r["contexts"] for r in rows), "<u2")
        pairs, self.asked_pair = np.unique(of * CONTEXTS + context, return_inverse=True)
        self.entry, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        n = np.concatenate([_unpack(r["counts"]) for r in rows[:counted]])
        self.n = np.bincount(self.asked_pair[:len(n)], weights=n, minlength=len(pairs))

    def merged(self) -> dict:
        return {"langs": [self.langs], "words": [self.words[self.word].tobytes()], "lang": [_pack(self.lang)],
                "pairs": [_pack(np.bincount(self.entry, minlength=len(self.word)))],
                "contexts": [self.context.astype("<u2").tobytes()], "counts": [_pack(self.n)]}


def _merge(table: pa.Table) -> pa.Table:
    found = Pairs(table.select(PAIR_COLUMNS).to_pylist()).merged()
    fixed = {k: pa.array(v, pa.list_(pa.string()) if k == "langs" else pa.binary()) for k, v in found.items()}
    return pa.table({"bucket": table.column("bucket")[:1], "share": table.column("share")[:1], **fixed})


def _tables(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish ends up with when its customers sit down; ``pull`` is the weight of opening one.

    Customers come one by one at first and then in groups of a sixteenth of those already seated, within which
    the chance of a new table hardly moves.
    """
    tables = (customers > 0).astype(float)
    live = np.flatnonzero(customers > 1)
    seated = 1.0
    while len(live):
        group = np.minimum(max(1, seated // 16), customers[live] - seated)
        weight = pull[live]
        tables[live] += rng.binomial(group.astype(np.int64), weight / (weight + seated - discount * tables[live]))
        seated += max(1, seated // 16)
        live = live[customers[live] > seated]
    return tables


class Totals:
    """How full the restaurants are: customers and tables of each context, tables of each language and of the root."""

    def __init__(self, sums: pa.Table):
        lang, context, customers, tables = (sums.column(k).to_pylist() for k in ("lang", "context", "customers", "tables"))
        self.at = {x: i for i, x in enumerate(dict.fromkeys(lang))}
        self.customers, self.tables = np.zeros((2, len(self.at), CONTEXTS))
        self.lang_tables, self.root_tables = np.zeros(len(self.at)), 0.0
        for x, c, n, t in zip(lang, context, customers, tables):
            if c >= 0:
                self.customers[self.at[x], c], self.tables[self.at[x], c] = n, t
            elif c == -1:
                self.lang_tables[self.at[x]] = t
            elif c == -2:
                self.root_tables = self.vocabulary = t
            else:  # things met once and twice
                discount = min(0.95, max(0.1, n / max(1, n + 2 * t)))
                self.discount, self.upper = (discount, self.upper) if c == -3 else (self.discount, discount)

    discount = upper = 0.5
    vocabulary = 0.0


def _sums(c: Pairs, tables: np.ndarray, lang_tables: np.ndarray, root_tables: np.ndarray, more: list[tuple] = ()) -> pa.RecordBatch:
    """What a bucket adds to the totals: rows of lang, context (or -1 for the language, -2 for the root), customers and tables."""
    cells = c.lang[c.entry] * CONTEXTS + c.context
    cell, at = np.unique(cells, return_inverse=True)
    n, t = np.bincount(at, weights=c.n), np.bincount(at, weights=tables)
    size = len(c.langs)
    extra = [(-2, 0.0, float(root_tables.sum())), *more]
    langs = pa.array(c.langs, pa.string())
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([langs.take(pa.array(cell // CONTEXTS)), langs, langs.take(pa.array([0] * len(extra)))]),
        pa.array(np.concatenate([cell % CONTEXTS, np.full(size, -1), [e[0] for e in extra]]).astype(np.int64)),
        pa.array(np.concatenate([n, np.zeros(size), [e[1] for e in extra]])),
        pa.array(np.concatenate([t, np.bincount(c.lang, weights=lang_tables, minlength=size), [e[2] for e in extra]]))],
        ["lang", "context", "customers", "tables"])


def _seat(c: Pairs, totals: Totals, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One draw of the seating: tables of each pair, entry and word, and the probability of each pair."""
    d, e, base = totals.discount, totals.upper, 1 / (totals.vocabulary + 1)
    of = np.array([totals.at[x] for x in c.langs])
    cell = of[c.lang][c.entry], c.context
    open_, lang_open = STRENGTH + d * totals.tables[cell], (STRENGTH + e * totals.lang_tables)[of][c.lang]
    root_open = STRENGTH + e * totals.root_tables
    root = np.full(len(c.words), base)
    tables = (c.n > 0).astype(float)
    for again in (True, True, False):
        guests = np.bincount(c.entry, weights=tables, minlength=len(c.word))
        lang_tables = _tables(guests, lang_open * root[c.word], e, rng)
        at_root = np.bincount(c.word, weights=lang_tables, minlength=len(c.words))
        root_tables = _tables(at_root, np.full(len(at_root), root_open * base), e, rng)
        root = (at_root - e * root_tables + root_open * base) / (STRENGTH + totals.lang_tables.sum())
        p = (guests - e * lang_tables + lang_open * root[c.word]) / (STRENGTH + totals.tables.sum(axis=1))[of][c.lang]
        if again:
            tables = _tables(c.n, open_ * p[c.entry], d, rng)
    return tables, lang_tables, root_tables, (c.n - d * tables + open_ * p[c.entry]) / (STRENGTH + totals.customers[cell])


def _fit(counted: DataFrame) -> Totals:
    """Totals of the restaurants after the sweeps that settle them."""
    def over_buckets(draw) -> pa.Table:
        def run(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    yield draw(Pairs(batch.slice(i, 1).to_pylist()))

        sums = counted.select(PAIR_COLUMNS).mapInArrow(run, "lang string, context long, customers double, tables double")
        special = F.when(F.col("context") >= -1, F.col("lang"))  # the root's rows belong to no language
        same = F.struct(special.alias("lang"), "context")
        return sums.groupBy(same.alias("key")).agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).select("key.*", "customers", "tables").toArrow()

    def count(c: Pairs) -> pa.RecordBatch:
        seen = (c.n > 0).astype(float)
        entry = np.bincount(c.entry, weights=seen, minlength=len(c.word))
        word = np.bincount(c.word, weights=entry, minlength=len(c.words))
        more = [(k, float((x == 1).sum()), float((x == 2).sum())) for k, x in ((-3, c.n), (-4, entry))]
        return _sums(c, seen, (entry > 0).astype(float), (word > 0).astype(float), more)

    totals = Totals(over_buckets(count))
    for sweep in range(SETTLE):
        def draw(c: Pairs, totals=totals, sweep=sweep) -> pa.RecordBatch:
            tables, lang_tables, root_tables, _ = _seat(c, totals, np.random.default_rng([sweep, len(c.n)]))
            return _sums(c, tables, lang_tables, root_tables)

        settled = Totals(over_buckets(draw))
        settled.discount, settled.upper, settled.vocabulary = totals.discount, totals.upper, totals.vocabulary
        totals = settled
    return totals


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every document (doc_id, text, lang), learning from those that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (smoothed word frequencies) and score.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + size // SHARE_BYTES
    rows = stage(_ask(documents, max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES), shares))
    questions = rows.where("bucket is not null").select("piece", "share", "bucket", "first", *PAIR_COLUMNS)
    merged = f"bucket long, share long, {PAIRS}"
    counted = stage(questions.groupBy("bucket", "share").applyInArrow(_merge, merged).groupBy("bucket").applyInArrow(_merge, merged))
    totals = _fit(counted)
    train_tokens = float(totals.customers.sum())

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        given = asked.select(PAIR_COLUMNS).to_pylist()
        c = Pairs(model.select(PAIR_COLUMNS).to_pylist() + given, counted=1)
        p = sum(_seat(c, totals, np.random.default_rng([SETTLE + k, len(c.n)]))[3] for k in range(SAMPLES)) / SAMPLES
        steps = np.rint(-STEPS * np.log10(p)).astype("<u2")[c.asked_pair]
        known = np.bincount(c.word[c.entry], weights=c.n, minlength=len(c.words))[c.word][c.asked_entry]
        words = np.cumsum([len(model.column("words")[0].as_py()) // 8, *(len(r["words"]) // 8 for r in given)]).tolist()
        pairs = np.cumsum([len(model.column("contexts")[0].as_py()) // 2, *(len(r["contexts"]) // 2 for r in given)]).tolist()
        return pa.table({"piece": asked.column("piece"), "first": asked.column("first"), "pairs": asked.column("pairs"),
                         "known": pa.array([_pack(known[a:b]) for a, b in zip(words[:-1], words[1:])], pa.binary()),
                         "p": pa.array([steps[a:b].tobytes() for a, b in zip(pairs[:-1], pairs[1:])], pa.binary())})

    model = counted.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("share", F.col("share").cast("long"))
    answers = stage(questions.groupBy("bucket", "share").cogroup(model.groupBy("bucket", "share"))
                    .applyInArrow(answer, "piece long, first long, pairs binary, known binary, p binary"))

    def total(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("first")
        p = np.frombuffer(b"".join(answers.column("p").to_pylist()), "<u2") / -STEPS
        n = np.concatenate([np.repeat(_unpack(k), _unpack(m)) for k, m in zip(answers.column("known").to_pylist(), answers.column("pairs").to_pylist())])
        base = np.log10((n + SMOOTHING) / (train_tokens + SMOOTHING * (totals.vocabulary + 1)))
        result = []
        for tokens, width in zip(texts.column("tokens"), texts.column("width").to_pylist()):
            parts = np.frombuffer(tokens.as_py(), np.uint8).reshape(-1, width)
            at = sum(parts[:, k].astype(np.int64) << 8 * k for k in range(width))
            result.append((len(at), int((n[at] > 0).sum()), int(train_tokens), float(base[at].sum()), float(p[at].sum())))
        names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), **{k: [r[i] for r in result] for i, k in enumerate(names)}})

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = rows.where("tokens is not null").select("piece", "doc_id", "held_out", "width", "tokens")
    return texts.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        total, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of every document under ``tables_dir``."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
