"""Every corpus operator against brute force on small documents, and on empty and awkward tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, PASSAGE, SCHEMA, rows
from tickline.llm import byte_pairs, fingerprints, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_passages, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = byte_pairs.word_vocabulary()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


OPERATORS = {
    "byte pairs": lambda d: byte_pairs.round_trips(d, VOCABULARY),
    "fingerprints": fingerprints.compare_neighbours,
    "near duplicates": near_duplicates.near_duplicate_groups,
    "packing": lambda d: packing.pack(packing.token_pieces(d, VOCABULARY)),
    "personal data": personal_data.find_personal_data,
    "quality rules": quality_rules.quality_rules,
    "repeated passages": repeated_passages.kept_words,
    "sharding": sharding.shard_by_bytes,
    "mask": personal_data.mask_personal_data,
    "cut": repeated_passages.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_awkward_tables(no_documents, awkward_documents, name):
    assert OPERATORS[name](no_documents).count() == 0
    assert OPERATORS[name](awkward_documents).count() == awkward_documents.count()


def test_classifiers_on_empty_and_awkward_tables(no_documents, awkward_documents, labels):
    for documents in (no_documents, awkward_documents):
        for known in (labels, labels.limit(0)):
            network, grammar = quality_classifier.fit_quality(documents, known), toxicity.fit_grammar(documents, known)
            scores = documents.select(quality_classifier.quality_score(F.col("text"), network), toxicity.toxicity_score(F.col("text"), grammar)).collect()
            assert len(scores) == documents.count() and all(0 <= s <= 1 for r in scores for s in r)


def test_byte_pairs_equal_the_library(odd_documents, tokenizer):
    got = by_id(byte_pairs.round_trips(odd_documents, VOCABULARY))
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == want


def test_packing_is_gapless_and_close_to_its_bound(spark, odd_documents, tokenizer):
    pieces = packing.token_pieces(odd_documents, VOCABULARY, capacity=512)
    packed = packing.pack(pieces, capacity=512, per_partition=40).collect()
    for r in packed:
        ids = [*tokenizer.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start : r.start + 512]
        assert len(ids) == r.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512
    assert len(filled) == -(-sum(filled.values()) // 512)


def test_lower_bound_never_exceeds_a_packing():
    draw = random.Random(5)
    for _ in range(200):
        lengths = np.array([draw.randint(1, 100) for _ in range(draw.randint(1, 60))])
        _, _, room = packing.best_fit_decreasing(lengths, 100)
        assert packing.lower_bound(lengths, 100) <= len(room)
    # Three pieces over a third of a sequence each can't share one: only the functions see it, not the sum.
    assert packing.lower_bound(np.array([60] * 10), 100) == 10


def test_partitions_exchange_until_nothing_is_saved(spark, monkeypatch):
    # Two to three pieces fill a sequence and nearly all keep a gap, so that several exchanges save some.
    draw = random.Random(8)
    lengths = [draw.randint(130, 250) for _ in range(3000)]
    staged, tables = packing.staged, []
    monkeypatch.setattr(packing, "staged", lambda df, name: tables.append(staged(df, name)) or tables[-1])
    packed = packing.pack(spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE), capacity=512, per_partition=50)
    assert sorted(r.doc_id for r in packed.select("doc_id").collect()) == list(range(3000))
    passes = [t.where("offset = 0").agg(F.count("*"), F.count_if("given_up")).first() for t in tables[1:]]
    saved = [before[1] - after[0] for before, after in zip(passes, passes[1:])]
    assert all(s > 0 for s in saved[:-1])
    assert saved[-1] <= 0 or tables[-1].count() <= 50


def test_long_texts_are_trained_on_random_chunks_of_the_whole_text():
    long = "".join(f"{i:08d}" for i in range(100_000))
    cut = quality_classifier.training_chunks(long)
    places = [int(bytes(row[:8])) for row in cut]
    assert cut.shape == (quality_classifier.TRAINING_CHUNKS, quality_classifier.CHUNK) and places == sorted(set(places))
    assert places[0] < 20_000 and places[-1] > 80_000
    assert (quality_classifier.training_chunks("short") == quality_classifier.chunks("short")).all()


def test_sharding_levels_bytes_and_keeps_small_groups_whole(spark):
    draw = random.Random(3)
    texts = [" ".join("abc" for _ in range(draw.randint(1, 400))) + str(i % 700) for i in range(900)] + ["copied text " * 40] * 400
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows(texts), SCHEMA), per_task=100).collect()
    sizes, slots, shards_of = Counter(), {}, {}
    for r in placed:
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        shards_of.setdefault(text, set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 16
    assert all(len(s) == 1 for text, s in shards_of.items() if not text.startswith("copied"))


@pytest.mark.parametrize("others", [0, 1200])
def test_sharding_levels_copies_of_one_text(spark, others):
    texts = [f"{'other words ' * (i % 40)}{i}" for i in range(others)] + ["one text that makes up much of the table " * 6] * 1203
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    sizes = Counter()
    for r in placed:
        sizes[r.shard] += r.size
    assert len(placed) == len(texts) and len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in placed)


def test_personal_data(spark):
    # Invented addresses and numbers; the long one passes the Luhn check.
    text = "Write to a.b@mail.example.com_x@y.org, call +1 (555) 010-0199. Host 10.0.0.256 or 10.0.0.25.1.2.3.4; card 4111 1111-1111 1111 and 4111111111111112."
    found = personal_data.find_personal_data(spark.createDataFrame(rows([text, None]), SCHEMA))
    spans = by_id(found.select("doc_id", personal_data.written("base").alias("base")))
    kinds = {k: [text[int(a) : int(b)] for kind, a, b in (s.split(":") for s in spans[0].base.split(",")) if kind == k] for k in personal_data.KINDS}
    assert kinds == {"email": ["a.b@mail.example.com", "_x@y.org"], "ip": ["10.0.0.25", "1.2.3.4"], "card": ["4111 1111-1111 1111"], "phone": ["+1 (555) 010-0199"]}
    assert spans[1].base == ""
    masked = by_id(personal_data.mask_personal_data(spark.createDataFrame(rows([text, "Nothing here.", None]), SCHEMA)))
    assert masked[0].text.startswith("Write to <email><email>, call <phone>. Host 10.0.0.256 or <ip>.<ip>; card <card> and ")
    assert masked[1].text == "Nothing here." and masked[2].text is None


def test_unmarked_numbers_are_found_in_mid_sentence_and_side_by_side(spark):
    # Invented numbers and addresses.
    cases = {
        "call 555-010-0199 today": ["555-010-0199"],
        "Call (555) 010-0199. Then wait": ["(555) 010-0199"],
        "at 555-010-0199 2nd floor": ["555-010-0199"],
        "555-010-0199 555-010-0142 555-010-0143 now": ["555-010-0199", "555-010-0142", "555-010-0143"],
        "555 010 0199 555 010 0142 now": ["555 010 0199", "555 010 0142"],
        "cards 4111 1111 1111 1111 4000 0000 0000 0002 here": ["4111 1111 1111 1111", "4000 0000 0000 0002"],
        "hosts 10.0.0.1 1.2.3.4 up": ["10.0.0.1", "1.2.3.4"],
        "mail name[at]host or [me@host today": ["name[at]host", "[me@host"],
    }
    found = by_id(personal_data._candidates(spark.createDataFrame(rows(cases), SCHEMA)))
    for i, (text, want) in enumerate(cases.items()):
        assert [text[c.start : c.end] for name in personal_data.CANDIDATE_PATTERNS for c in found[i][name] or []] == want
    marked = [f"call +1 (555) 010-0{i} today" for i in range(100, 160)]
    masked = by_id(personal_data.mask_personal_data(spark.createDataFrame(rows([*marked, "call 1 (555) 010-0199 today"]), SCHEMA)))
    assert masked[60].text == "call <phone> today"


def test_repeated_passages(odd_documents):
    got, first, cut = by_id(repeated_passages.kept_words(odd_documents)), {}, by_id(repeated_passages.without_repeats(odd_documents))
    words = [WORD.findall(t or "") for t in ODD_TEXTS]
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert WORD.findall(cut[i].text or "") == WORD.findall(kept)
    assert cut[6].text == "Before it all and after"


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(11)
    base = [[f"w{draw.randint(0, 500)}" for _ in range(120)] for _ in range(6)]
    texts = [None, "", "One two", "one TWO", PASSAGE]
    for i in range(700):
        # More copies of the first text than one block holds, each with its own few edits.
        words = list(base[0 if i < 600 else i % 6])
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = f"e{draw.randint(0, 10**6)}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows(texts), SCHEMA)))
    assert {i: (len(sets[i]), find(i)) for i in range(len(texts))} == {i: (r.n_shingles, r.component_id) for i, r in got.items()}


def test_blocks_stay_bounded_in_a_family_of_unlike_texts(spark, monkeypatch):
    linker = near_duplicates._block_linker

    def bounded_linker(shingle_words):
        link = linker(shingle_words)

        def checked(rows):
            assert rows["member"].nunique() < 150, "a block grows with its family"
            return link(rows)

        return checked

    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr(near_duplicates, "_block_linker", bounded_linker)
    # Pages with one template are about half alike; each of the last 20 is a near copy of one before.
    template = " ".join(f"t{i}" for i in range(60))
    pages = [f"{template} " + " ".join(f"p{i}x{k}" for k in range(28)) for i in range(380)]
    pages += [f"{p} more" for p in pages[:20]]
    visits, seen = near_duplicates._visits, []
    monkeypatch.setattr(near_duplicates, "_visits", lambda *given: seen.append(visits(*given)) or seen[0])
    got = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows(pages), SCHEMA)))
    assert {i: r.component_id for i, r in got.items()} == {i: i - 380 if i >= 380 else i for i in range(400)}
    # Only the near copies visit another block, not all pages with the template.
    assert 0 < seen[0].count() <= 40


def test_similar_sets_share_one_of_their_rarest_shingles():
    draw = np.random.default_rng(4)
    for _ in range(300):
        n = int(draw.integers(1, 120))
        base = draw.choice(400, n, replace=False)
        one, two = (np.unique(np.append(base[draw.random(n) < 0.93], draw.integers(0, 400, draw.integers(1, 4)))).astype(np.uint64) for _ in range(2))
        shared = [np.unique(draw.choice(400, 90)).astype(np.uint64) for _ in range(3)]
        (_, _, _, (a, a_rarest), (b, b_rarest)) = near_duplicates._rarest_first([*shared, one, two], np.array([True] * 3 + [False] * 2))
        if 100 * len(np.intersect1d(one, two)) >= 80 * len(np.union1d(one, two)):
            assert set(a[:a_rarest]) & set(b) or set(a) & set(b[:b_rarest])


def test_a_document_without_an_id_has_no_group(spark):
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(7, PASSAGE), (None, PASSAGE), (8, PASSAGE)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.doc_id) == [(7, 7), (8, 7)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_sketch_estimates_similarity():
    draw = np.random.default_rng(2)
    for n in (1, 3, 50, 4000):
        shared, own = draw.integers(0, 2**63, n, dtype=np.uint64), draw.integers(0, 2**63, (2, max(1, n // 8)), dtype=np.uint64)
        a, b = (near_duplicates.sketch(np.unique(np.concatenate([shared, o])), 2000) for o in own)
        assert abs((a == b).mean() - n / (n + 2 * max(1, n // 8))) < 0.06


def test_fingerprints(odd_documents):
    got, order = by_id(fingerprints.compare_neighbours(odd_documents)), list(range(len(ODD_TEXTS)))[::-1]
    for i, after in zip(order, [*order[1:], order[0]]):
        text, following = ODD_TEXTS[i] or "", ODD_TEXTS[after] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and got[i].fingerprint == fingerprints.fingerprint(text)
    assert got[5].fingerprint == got[4].fingerprint and got[5].near_next == 1.0


def test_quality_rules(spark, odd_documents):
    texts = [*ODD_TEXTS, "same five words right here " * 6, "A line.\nA line.\n \nOther # $ line", "The cat sat on the mat and it was a very fine day for all of us in the garden."]
    for i, r in by_id(quality_rules.quality_rules(spark.createDataFrame(rows(texts), SCHEMA))).items():
        text = texts[i] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = len({j for k, w in enumerate(windows) if count[w] > 1 for j in range(k, k + 5)})
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words)) and not (r.base_failed and r.kept)
    assert r.kept


def test_toxicity_reads_clauses():
    grammar = toxicity.ToxicityGrammar({w: toxicity.INSULT for w in toxicity.WORDS[toxicity.INSULT]})
    seen = lambda text: [toxicity.PATTERNS[i] for i in np.flatnonzero(grammar.patterns(text))]
    assert seen("You are an idiot.") == [(toxicity.INSULT, False, False, True)]
    assert seen("She is not an idiot. Fine weather.") == [(toxicity.INSULT, True, False, True)]
    assert seen("One said that idiot was a word") == [(toxicity.INSULT, False, True, False)]
    assert seen("Nothing at all. Videotrash") == []


# Made-up sentences in four languages: an aimed insult, a denied one, a quoted one and a threat.
SENTENCES = """You are an idiot.|She is not an idiot.|He said that idiot was a word.|I will kill you.
Du bist ein Idiot.|Sie ist kein Idiot.|Er sagte, Idiot sei ein Wort.|Ich werde dich umbringen.
Tu es un idiot.|Elle n'est pas une idiote.|Il a dit que idiot est un mot.|Je vais te tuer.
Eres un idiota.|Ella no es una idiota.|Dijo que idiota era una palabra.|Te voy a matar."""


def test_toxicity_tells_attacks_from_denied_and_quoted_ones(spark, sf001):
    documents, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    grammar = toxicity.fit_grammar(documents, labels)
    for sentences in SENTENCES.splitlines():
        assert [grammar.score(s) >= 0.7 for s in sentences.split("|")] == [True, False, False, True], sentences
    labelled = documents.join(labels, "doc_id").where("toxic IS NOT NULL").select("toxic", toxicity.toxicity_score(F.col("text"), grammar).alias("score")).collect()
    caught = {label: np.mean([r.score >= 0.7 for r in labelled if r.toxic == label]) for label in (0, 1)}
    # Some labels are wrong: about a quarter of the texts labelled toxic hold no attack.
    assert caught[1] > 0.6 and caught[0] < 0.02


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, sf001, label):
    documents, known = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    job, cut = (quality_classifier.document_quality, 0.5) if label == "quality" else (toxicity.document_toxicity, 0.7)
    held = job(spark, sf001).where("held_out").join(known.where(F.col(label).isNotNull()), "doc_id").collect()
    assert documents.count() == 1000 and len(held) > 100
    assert np.mean([(r.score >= cut) == r[label] for r in held]) > 0.93


def test_pipeline(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    assert 0.5 * documents.count() < packed.select("doc_id").distinct().count() < documents.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= packing.SEQUENCE_TOKENS


def test_pipeline_on_empty_and_awkward_tables(spark, no_documents, awkward_documents, labels, tmp_path):
    for name, documents in {"none": no_documents, "awkward": awkward_documents}.items():
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{name}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, f"{tmp_path}/{name}")
            assert docs.columns == documents.columns
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {r.doc_id for r in packed} <= {r.doc_id for r in documents.collect()}
