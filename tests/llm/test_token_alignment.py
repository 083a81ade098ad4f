"""Token overlaps against a plain alignment of whole texts. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuvee.llm import token_alignment
from cuvee.llm.bpe import byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
FIRST, SECOND = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
FIRST.encode_special_tokens = True
ALIGNER = token_alignment.WordAligner(*FILES)
VALUES = {letter: value for value, letter in enumerate(byte_letters())}


def plain_alignment(text):
    """Groups as text, and the linked pairs of ids with repeats; nothing if the tokens change the text."""
    if not text:
        return None
    a, b = FIRST.encode(" " + text, add_special_tokens=False).ids, SECOND.encode(text)
    one = [bytes(VALUES[c] for c in FIRST.id_to_token(i)) for i in a]
    two = [bytes([i - 3]) if SECOND.is_byte(i) else SECOND.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(one) == b"".join(two) == (" " + text).encode():
        return None
    ends = np.cumsum([len(t) for t in one]), np.cumsum([len(t) for t in two])
    places = np.union1d(*ends)
    links = [(a[i], b[j]) for i, j in zip(np.searchsorted(ends[0], places), np.searchsorted(ends[1], places))]
    groups, i, j = [], 0, 0
    for end in np.intersect1d(*ends):
        k, m = np.searchsorted(ends[0], end) + 1, np.searchsorted(ends[1], end) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        i, j = k, m
    return len(a), len(b), groups, links


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    lexicon = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(1, 9))) for _ in range(300)] + ["42,", "é", "(x)", "\n", "\t\n", ""]
    texts = [None, "", " ", "  \n x ", "A" * 5000, "x y " * 9000, "a\x1c b   c  d", "▁ no", "<s> <|endoftext|>", "😀 \x00"]
    texts += [" ".join(rng.choices(lexicon, k=rng.randint(1, 300))) for _ in range(120)]
    return texts + rng.choices(texts, k=30)


def test_counts_and_groups(spark, texts):
    docs = spark.createDataFrame([(i if i else None, t, 1, "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int, radix string").repartition(3)
    got = {r.doc_id or 0: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *FILES).collect()}
    aligned = [plain_alignment(t) for t in texts]
    holding = Counter(pair for found in aligned if found for pair in set(found[3]))
    highest = defaultdict(int)
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    assert len(got) == len(texts) and sum(found is None for found in aligned) >= 3
    for i, found in enumerate(aligned):
        expected = (0,) * 6 + ("",)
        if found:
            n_a, n_b, groups, links = found
            expected = (n_a, n_b, len(groups), len(links), sum(holding[p] == highest[p[0]] for p in links),
                        sum(holding[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
        assert got[i] == expected, repr(texts[i])[:80]


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_many_runs_of_a_partition(spark, texts, monkeypatch):
    """Counts don't depend on how many runs there are and how often they are merged."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12, "doc_id")
    one = token_alignment.align_tokens(docs.coalesce(1), *FILES)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    assert sorted(token_alignment.align_tokens(docs, *FILES).collect()) == sorted(one.collect())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t\x0b\x1c\x85  　ab'sé漢▁1.<>😀́"), max_size=30))
def test_words_align_like_whole_texts(text):
    words, expected = token_alignment.split_words(text), plain_alignment(text)
    aligned = ALIGNER.align(words)
    assert "".join(words) == (" " + text if text else "")
    assert (None in aligned.groups) == (bool(text) and expected is None)
    if expected:
        assert ";".join(aligned.groups) == ";".join(expected[2])
        assert aligned.pairs.tolist() == [a * ALIGNER.width + b for a, b in expected[3]]
