"""Token groups equal those found by comparing all token ends of the whole tokenizers' output."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from demandcast.llm import token_alignment as ta
from demandcast.llm.token_lengths import encode_text, load_ranks, vocabulary_path

PARTS = ["a", "b", " ", " ", "\n", "\t", "\xa0", "é", "the", " the", "'s", "▁", "1", "23", "!", "..", "　", "日本",
         "😀", "<s>", "\x1c", "\r\n", "\x85", "\0", "ﬁ", "<0x41>"]


def odd_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(400)]
    return [*texts, None, "", "the end of the day " * 3000, texts[0]]


def expected(texts):
    a_tokens = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    ranks = load_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    found, counts = [], Counter()
    for text in texts:
        spelled = (" " + (text or "")).encode()
        a = [(i, ranks.decode_single_token_bytes(i))
             for i in a_tokens.encode(spelled.decode(), add_special_tokens=False).ids] if text else []
        b = []
        for i in b_tokens.encode(text or ""):
            piece = b_tokens.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_tokens.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(t for _, t in b) != spelled or not text:
            a, b = [], []
        ends = []
        for side in (a, b):
            at, places = 0, {}
            for k, (_, token) in enumerate(side, 1):
                at += len(token)
                places[at] = k
            ends.append(places)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            m, n = ends[0][end], ends[1][end]
            groups.append(",".join(str(x) for x, _ in a[i:m]) + "|" + ",".join(str(x) for x, _ in b[j:n]))
            links.append((a[m - 1][0], b[n - 1][0]))
            i, j = m, n
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(k, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for k, (n_a, n_b, groups, links) in enumerate(found)]


def test_equals_all_ends(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ta.align_tokenizers(docs, vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model"))
    assert sorted(tuple(r) for r in got.collect()) == expected(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokenizers(docs, vocabulary_path("byte_bpe_50k.tiktoken"),
                               vocabulary_path("piece_bpe_32k.model")).count() == 0


def test_aligner_keeps_nothing_of_a_text():
    """Texts of ever new words leave no memory behind in a worker."""
    aligner = ta.load_aligner(vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model"))
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(1000)) for _ in range(20)]
    aligner.align(texts[0])
    tracemalloc.start()
    for text in texts:
        aligner.align(text)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1_000_000


def test_long_white_space():
    encoding = load_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    for blank in (" ", "\n", " \t", "　"):
        for text in ("x" + blank * 12_000 + "y z", blank * 12_000, "x" + blank * 12_000, blank * 12_000 + "\ny"):
            assert encode_text(encoding, text) == encoding.encode_ordinary(text)
    assert len(encode_text(encoding, "a" + " " * 2_000_000 + "b")) == 2_000_001
