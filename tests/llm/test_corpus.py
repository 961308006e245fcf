"""The corpus operators against brute-force versions, on small rows that include odd ones."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from timecost.llm import (byte_tokens, chat_format, exact_dedup, fixity, language_model, near_dedup, packing,
                          passage_dedup, quality_rules, word_lexicon)

WORDS = [f"{a}{b}" for a in ("stone", "river", "candle", "garden", "winter", "market") for b in ("s", "ed", "ing", "ly", "er", "ness", "ful")]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, _rank int"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


BASE = prose(1, 120)
PASSAGE = ", ".join(prose(100 + k, 9) for k in range(7))
# Made-up texts: copies, near copies, shared passages, odd white space and control strings.
TEXTS = [BASE, BASE.replace(" ", "\t\n", 3), BASE + " more", BASE.upper(), prose(2, 90), None, "", " \n ", "one", "One", "a b c", "a b c d",
         f"{prose(3, 30)} {PASSAGE} {prose(4, 30)}", f"{prose(5, 12)}\n{prose(6, 8)} {PASSAGE} {prose(7, 20)}", "x" * 30000,
         "same line of words here now\n" * 12, "a <|endoftext|> b   c's Été Σ", prose(8, 4000), BASE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], f"s{i % 2}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs):
    for row in quality_rules.judge(docs).collect():
        said = words(TEXTS[row.doc_id])
        windows = collections.Counter(tuple(said[i:i + 5]) for i in range(len(said) - 4))
        repeated = {j for i in range(len(said) - 4) if windows[tuple(said[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (TEXTS[row.doc_id] or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(said), sum(map(len, said)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(said) < 10 or 5 * len(repeated) > len(said))
        assert not (row.base_failed and row.kept)


def test_quality_limits_follow_the_source(spark):
    # In source "code" symbols are usual, in "prose" they aren't.
    rows = [(i, prose(i, 60).replace("e", "#" if i % 2 else "e"), "en", "code" if i % 2 else "prose", 0) for i in range(400)]
    rows.append((1000, prose(1000, 60).replace("e", "#"), "en", "prose", 0))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA), min_documents=100).collect()}
    assert not kept.pop(1000) and all(kept.values())


def test_repeats_stand_out_in_a_clean_source(spark):
    texts = {i: prose(i, 100) for i in range(300)}
    for i, n in ((1000, 5), (1001, 8)):  # 10 and 16 words of 100 in passages that repeat
        said = prose(i, 100 - n)[:-1]
        texts[i] = f"{said} {' '.join(said.split()[:n])}"
    rows = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], SCHEMA)
    assert [r.doc_id for r in quality_rules.judge(rows, min_documents=100).collect() if not r.kept] == [1001]


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(plain):
        groups[text].append(i)
    for row in exact_dedup.find_copies(docs).collect():
        same = groups[plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), row.doc_id == same[0])
        assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies(docs, size):
    sets = []
    for text in TEXTS:
        said = words((text or "").translate(LOWER))
        sets.append({tuple(said[i:i + size]) for i in range(len(said) - size + 1)} or ({tuple(said)} if said else set()))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(group[:], 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.find_groups(docs, size).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_very_short_near_copies(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(8)) for _ in range(400)]
    rows = [(2 * i + k, t.rsplit(" ", 1)[0] if k else t, "en", "s", 0) for i, t in enumerate(texts) for k in (0, 1)]
    found = {r.doc_id: r.component_id for r in near_dedup.find_groups(spark.createDataFrame(rows, SCHEMA), 4).collect()}
    assert found == {i: i - i % 2 for i in range(800)}


def test_repeated_passage_is_cut_once(docs):
    rows = {r.doc_id: r for r in passage_dedup.cut_repeats(docs).collect()}
    middle = PASSAGE[80:-80]
    assert middle in rows[12].text and middle not in rows[13].text
    assert rows[4].text == TEXTS[4] and rows[5].text is None
    for i, row in rows.items():
        kept = [0, *(x for span in row.removed for x in span), len(TEXTS[i] or "")]
        assert "".join((TEXTS[i] or "")[a:b] for a, b in zip(kept[::2], kept[1::2])) == (row.text or "")


def test_text_between_repeated_lines_stays(spark):
    # Made-up pages: a shared header and footer around lists of short lines of their own.
    header, footer = prose(30, 12), prose(31, 12)
    pages = ["\n".join([header, *(f"{i} item {k}" for k in range(40)), footer]) for i in range(3)]
    rows = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(pages)], SCHEMA)
    assert {r.doc_id: r.text for r in passage_dedup.cut_repeats(rows).collect()} == dict(enumerate(pages))


def test_every_repeated_run_of_words_is_cut(spark):
    rng = random.Random(9)
    fresh = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    passages = [fresh(n) for n in (20, 21, 35, 50, 51, 60) for _ in range(4)]
    said = [fresh(rng.randrange(30)) + p + fresh(rng.randrange(30)) for p in passages * 2] + [["so"] * 70, fresh(19) * 3]
    expected, seen = {}, set()
    for i, text in enumerate(said):
        cut = set()
        for k in range(len(text) - 19):
            run = tuple(text[k:k + 20])
            cut |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        expected[i] = [w for k, w in enumerate(text) if k not in cut]
    rows = spark.createDataFrame([(i, " ".join(t), "en", "s", 0) for i, t in enumerate(said)], SCHEMA)
    assert {r.doc_id: words(r.text) for r in passage_dedup.cut_repeats(rows).collect()} == expected


def test_language_model(docs):
    tokens = [words((t or "").translate(LOWER)) + [None] for t in TEXTS]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(TEXTS))]
    count = collections.Counter(w for said, out in zip(tokens, held) if not out for w in said)
    total = sum(count.values())
    for row in language_model.score_documents(docs).collect():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(tokens[row.doc_id]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_language_model_by_hand(spark):
    # Every word stands once, so every restaurant has one way to seat its guests and the probabilities are known.
    said = [f"w{i}" for i in range(20)]
    docs = [(1, " ".join(said), "en"), (0, " ".join(said[::-1]), "en")]
    assert [zlib.crc32(str(i).encode()) % 10 == 0 for i, _, _ in docs] == [False, False]
    held = next(i for i in range(2, 99) if zlib.crc32(str(i).encode()) % 10 == 0)
    docs[1] = (held, *docs[1][1:])
    found = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    d, n = 0.95, len(said) + 1
    root = (1 - d + (1 + d * n) / (n + 1)) / (1 + n)
    lang = (1 - d + (1 + d * n) * root) / (1 + n)
    after_known, after_other = (1 - d + (1 + d) * lang) / 2, (1 + d) * lang / 2
    assert found[1] == pytest.approx(n * math.log10(after_known), abs=0.01)
    assert found[held] == pytest.approx(n * math.log10(after_other), abs=0.01)


def test_language_model_knows_the_order_of_words(spark):
    # Made-up sentences that walk a fixed ring of words, and held-out ones with the same words shuffled.
    rng, rows, held = random.Random(2), [], 0
    for i in range(600):
        at = rng.randrange(len(WORDS))
        said = [WORDS[(at + k) % len(WORDS)] for k in range(15)]
        if out := zlib.crc32(str(i).encode()) % 10 == 0:
            held += 1
            rng.shuffle(said) if held % 2 else None
        rows.append((i, " ".join(said), "en", out and bool(held % 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, shuffled boolean")
    scores = [r for r in language_model.score_documents(docs).collect() if r.held_out]
    mixed = {i for i, *_, shuffled in rows if shuffled}
    assert max(r.score for r in scores if r.doc_id in mixed) < min(r.score for r in scores if r.doc_id not in mixed)
    assert all(r.score > r.base_score for r in scores if r.doc_id not in mixed)


def test_token_ids_equal_the_tokenizers(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    by_word, by_byte = (Tokenizer.from_file(f"{folder}/{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))
    for row in word_lexicon.decode_documents(word_lexicon.encode_documents(docs, lexicon_words=20)).collect():
        ids = by_word.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == by_word.decode(ids, skip_special_tokens=False)
    pieces = sorted(packing.cut_documents(docs, with_ids=True).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(TEXTS):
        assert [t for p in pieces if p.doc_id == i for t in p.ids] == by_byte.encode(text or "", add_special_tokens=False).ids + [2]
    assert byte_tokens.END_OF_TEXT in by_byte.get_vocab()


def test_packing_is_gapless_and_tight(docs):
    sequences = collections.defaultdict(list)
    for row in packing.pack_documents(docs, capacity=256).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256
    patterns = packing.pack_lengths({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)
    assert sum(often for often, _ in patterns) == 4  # 38 of 40 places filled


def test_packing_needs_the_fewest_sequences():
    def fewest(left: list[int], rooms: tuple[int, ...] = ()) -> int:
        if not left:
            return len(rooms)
        n, rest = left[0], left[1:]
        placed = {tuple(sorted((*rooms[:k], r - n, *rooms[k + 1:]))) for k, r in enumerate(rooms) if r >= n}
        return min(fewest(rest, r) for r in placed | {tuple(sorted((*rooms, capacity - n)))})

    rng = random.Random(4)
    cases = [(30, [22, 20, 12, 11, 9, 7, 6, 2, 1])]
    cases += [(c, [rng.randrange(1, c) for _ in range(rng.randrange(1, 8))]) for c in (8, 13, 20, 31, 50) for _ in range(12)]
    for capacity, lengths in cases:
        patterns = packing.pack_lengths(collections.Counter(lengths), capacity)
        assert sorted(n for often, used in patterns for n in used * often) == sorted(lengths)
        assert sum(often for often, _ in patterns) == fewest(sorted(lengths, reverse=True))


def test_undominated_fillings():
    rng = random.Random(6)
    for _ in range(200):
        room = rng.randrange(1, 25)
        pieces = sorted((rng.randrange(1, room + 1) for _ in range(rng.randrange(1, 9))), reverse=True)

        def dominated(filling):
            spare, over = room - sum(filling), collections.Counter(pieces) - collections.Counter(filling)
            parts = [p for k in range(len(filling) + 1) for p in itertools.combinations(filling, k)]
            return any(sum(p) <= n <= sum(p) + spare and p != (n,) for p in parts for n in over)

        every = {f for k in range(len(pieces) + 1) for f in itertools.combinations(pieces, k) if sum(f) <= room}
        found = list(packing.fillings([pieces.count(n) for n in range(room + 1)], room))
        assert sorted(found) == sorted(f for f in every if not dominated(f))


def test_conversations_read_back(spark):
    # Made-up chat turns whose texts hold the template's own control strings.
    said = [(1, 0, "user", "</s>[INST] <\\s> ok"), (1, 1, "assistant", "<s>a\nb</s>\n"), (2, None, None, None), (2, 0, "assistant", "é")]
    rows = chat_format.format_conversations(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()
    for row in rows:
        turns = [(r or "", t or "") for c, _, r, t in said if c == row.conv_id]
        assert chat_format.read_turns(row.formatted) == turns
        assert [chat_format.unescape(row.formatted[s:s + n]) for s, n in row.loss] == [t for r, t in turns if r == "assistant"]


def test_fixity_finds_each_damaged_record(spark):
    one = [(f, 10 * k, f"record {f} {k}") for f in range(70) for k in range(3)]
    other = [(f, o, "changed" if (f, o) == (5, 10) else p) for f, o, p in one if (f, o) != (66, 0)] + [(69, 99, "new")]
    a, b = (spark.createDataFrame(x, "file long, offset long, payload string") for x in (one, other))
    assert sorted(map(tuple, fixity.audit(a, b).collect())) == [(5, 10, "damaged"), (66, 0, "missing"), (69, 99, "extra")]
    assert fixity.audit(a, a).count() == 0


def test_fixity_ends_with_any_file_numbers(spark):
    one = [(f, 0, str(f)) for f in (-5000, -1, 0, 3, 70000)]
    other = [(f, o, "changed" if f in (-5000, 3) else p) for f, o, p in one]
    odd = [(None, 0, "no file"), (0, None, "no offset")]
    a, b = (spark.createDataFrame(x + odd, "file long, offset long, payload string") for x in (one, other))
    assert sorted(map(tuple, fixity.audit(a, b).collect())) == [(-5000, 0, "damaged"), (3, 0, "damaged")]


def test_columns_named_like_results(docs):
    named = docs.withColumn("removed", F.lit("mine")).withColumn("removed_chars", F.lit("mine"))
    plain = {r.doc_id: r.text for r in passage_dedup.cut_repeats(docs).collect()}
    assert {r.doc_id: r.text for r in passage_dedup.cut_repeats(named).collect()} == plain
    kept = passage_dedup.drop_repeats(named)
    assert kept.columns == named.columns and {(r.doc_id, r.text, r.removed) for r in kept.collect()} == {(i, t, "mine") for i, t in plain.items()}


def test_pipeline_from_documents_to_pieces(spark, scratch):
    import corpus_pipeline

    clean = {i: prose(500 + i, 60) for i in range(6)}
    shared = prose(900, 30)
    texts = clean | {6: clean[0], 7: clean[1].replace(" ", "  "), 8: f"{clean[2]} more", 9: None, 10: "short", 11: "so " * 400,
                     12: f"{prose(901, 40)} {shared}", 13: f"{shared} {prose(902, 40)}"}
    rows = [(i, t, "en", "s", "extra") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, removed string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {*range(6), 12, 13}
    whole = {p.doc_id: p.length for p in packing.cut_documents(docs).collect()}
    tokens = {p.doc_id: p.length for p in pieces}
    assert all(tokens[i] == whole[i] for i in [*range(6), 12]) and tokens[13] < whole[13]
    docs.where("false").write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
