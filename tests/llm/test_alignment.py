"""Links between tokens of two tokenizers against a byte-by-byte version. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import alignment


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


def expected(texts, folder):
    """Groups, links and counts of all texts, from the tokenizers' own vocabularies."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()
    of_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, held = [], Counter()
    for text in texts:
        tokens = [[], []]
        if text:
            ids = a.encode(f" {text}", add_special_tokens=False)
            tokens = [[(i, bytes(letters[c] for c in t)) for i, t in zip(ids.ids, ids.tokens)], [(i, of_b(i)) for i in b.encode(text)]]
            if any(b"".join(t for _, t in side) != f" {text}".encode() for side in tokens):
                tokens = [[], []]
        ends = []
        for side in tokens:
            at = 0
            ends.append([at := at + len(t) for _, t in side])
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for k, side in enumerate(tokens):
            for (i, _), end in zip(side, ends[k]):
                groups[next(n for n, cut in enumerate(cuts) if end <= cut)][k].append(i)
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(links))
        found.append((len(tokens[0]), len(tokens[1]), groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [(n_a, n_b, len(groups), len(links), sum(held[l] == highest[l[0]] for l in links), sum(held[l] for l in links),
             hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest()
             if groups else "") for n_a, n_b, groups, links in found]


def texts():
    draw = random.Random(7)
    parts = ["the", "unbelievable", " ", "  ", "\n", "\t", "é", "naïve", "你好", "🎉", "<|endoftext|>", "</s>", "1234567", "...", "'s", "\x00", "ß"]
    odd = ["", None, " ", "  two", "▁ changes", "a ▁", "<s>", "x" * 300, "the the the"]
    return odd + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(150)] + ["the the the"]


@pytest.mark.parametrize("sent_pairs", [alignment.SENT_PAIRS, 40, 1])
def test_same_as_byte_by_byte(spark, folder, sent_pairs):
    rows = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").withColumn("pairs", F.lit("own"))
    aligned = alignment.stored(alignment.align_tokens(rows.repartition(3), folder))
    size_b = len(alignment.PieceTokenizer(folder).tokens)
    found = {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
             for r in alignment.count_links(aligned, size_b, sent_pairs).collect()}
    assert found == dict(enumerate(expected(texts(), folder)))


def test_forgotten_windows_are_aligned_again(folder, monkeypatch):
    flat = lambda found: [list(column) for column in found]
    known = alignment.Aligner(folder)
    first = flat(known.align(texts()))
    monkeypatch.setattr(alignment, "KNOWN_BYTES", 0)
    assert flat(known.align(texts())) == first


def test_long_texts_and_empty_tables(spark, folder):
    long = [" " * 3_000_000, "word " * 300_000, "x" * 200_000]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(long)], "doc_id long, text string")
    found = alignment.align_tokens(rows, folder).orderBy("doc_id").collect()
    assert [r["n_groups"] > 0 for r in found] == [True] * 3
    assert found[1]["n_groups"] >= 300_000
    nothing = alignment.stored(alignment.align_tokens(rows.limit(0), folder))
    assert alignment.count_links(nothing, 32_000).count() == 0
