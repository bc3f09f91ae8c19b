"""Token counts, alignment of two tokenizers and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS, PASSAGE, SCHEMA, rows
from tickline.llm import alignment, spelling_variants, token_counts

OPERATORS = {
    "token counts": lambda d: token_counts.token_counts(d, token_counts.byte_vocabulary()),
    "alignment": lambda d: alignment.align(d, token_counts.byte_vocabulary(), alignment.piece_model()),
}
#: Parts at which tokenizers tell white space, letters and special tokens apart.
PARTS = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "　", "▁", "a", "é", "'s", "1", "<|endoftext|>", "|>", "</s>", "<0x41>", "中", "ß", "́", "𝔘", "!", ".", "\x00"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return [*ODD_TEXTS, *("".join(draw.choice(PARTS) for _ in range(draw.randint(1, 14))) for _ in range(3000)), *[PASSAGE] * 20]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_awkward_tables(no_documents, awkward_documents, name):
    assert OPERATORS[name](no_documents).count() == 0
    assert OPERATORS[name](awkward_documents).count() == awkward_documents.count()


def test_token_counts_equal_the_library(spark, texts):
    tokenizer = Tokenizer.from_file(token_counts.byte_vocabulary())
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in OPERATORS["token counts"](spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}


def _written(tokens: list[tuple[int, int]], both: set[int]) -> list[str]:
    """Ids joined by commas, a group for each of the shared ends."""
    groups, open_ids = [], []
    for end, i in tokens:
        open_ids.append(str(i))
        if end in both:
            groups.append(",".join(open_ids))
            open_ids = []
    return groups


def test_alignment_equals_brute_force(spark, texts):
    tokenizer, pieces = Tokenizer.from_file(token_counts.byte_vocabulary()), sentencepiece.SentencePieceProcessor(model_file=alignment.piece_model())
    tokenizer.encode_special_tokens = True
    aligner = alignment.Aligner(token_counts.byte_vocabulary(), alignment.piece_model())
    found, holders = {}, Counter()
    for i, text in enumerate(texts):
        a, b = (tokenizer.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled = [b"".join(table[t] for t in ids) == f" {text}".encode() for ids, table in ((a, aligner.first_bytes), (b, aligner.second_bytes))]
        ends = []
        for ids, table in ((a, aligner.first_bytes), (b, aligner.second_bytes)):
            at, side = 0, []
            for t in ids if all(spelled) else []:
                at += len(table[t])
                side.append((at, t))
            ends.append(side)
        both = {e for e, _ in ends[0]} & {e for e, _ in ends[1]}
        starts = [dict(zip([0, *(e for e, _ in side)], side)) for side in ends]
        links = [(t, u) for s, (e, t) in starts[0].items() for r, (f, u) in starts[1].items() if max(s, r) < min(e, f)] if len(ends[0]) < 3000 else None
        if links is None:  # the long text: tokens that overlap follow each other
            links, j = [], 0
            for e, t in ends[0]:
                while True:
                    links.append((t, ends[1][j][1]))
                    if ends[1][j][0] > e:
                        break
                    j += 1
                    if ends[1][j - 1][0] == e:
                        break
        found[i] = ends, links, ";".join(f"{x}|{y}" for x, y in zip(*(_written(side, both) for side in ends)))
        holders.update(set(links))
    best = defaultdict(int)
    for (t, _), n in holders.items():
        best[t] = max(best[t], n)
    got = {r.doc_id: tuple(r)[1:] for r in OPERATORS["alignment"](spark.createDataFrame(rows(texts), SCHEMA)).collect()}
    assert sum(not links for _, links, _ in found.values()) < len(texts) // 2
    for i, (ends, links, groups) in found.items():
        counts = [holders[p] for p in links]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        want = (len(ends[0]), len(ends[1]), groups.count("|"), len(links), sum(n == best[t] for n, (t, _) in zip(counts, links)), sum(counts), digest)
        assert got[i] == want, texts[i]


def test_spelling_variants_equal_brute_force(spark, no_documents):
    draw = random.Random(2)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(2, 6))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=60)).title() for _ in range(80)]
    count = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-ß]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    known = {w: n for w, n in count.items() if len(w) >= 3 and n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = {}
    for w, n in known.items():
        others = [o for o in known if near(w, o)]
        form = min(others, key=lambda o: (-known[o], o), default=None)
        want[w] = (n, len(others), form if form and known[form] >= 3 * n else None)
    got = spelling_variants.spelling_variants(spark.createDataFrame(rows([*texts, None, ""]), SCHEMA), min_letters=3, min_count=2, ratio=3).collect()
    assert {r.word: (r.n, r.n_near, r.form) for r in got} == want and any(f for *_, f in want.values())
    for r in got:
        root = r.word
        while want[root][2]:
            root = want[root][2]
        assert r.root == root and r.form_n == known.get(r.form)
    assert spelling_variants.spelling_variants(no_documents).count() == 0
