"""Token groups, links and counts against a plain version over every text."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ecoframe.llm import alignment, bpe

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."), (1, "The quick brown fox jumps over the lazy dog."), (2, None), (3, ""), (4, " "), (5, "  two  spaces  "),
    (6, "naïve Žluťoučký kůň 漢字 🙂  x\x00y\tz\n\n w"), (7, "a▁b"), (8, "<s> </s> <|endoftext|> <0x41> x"), (None, "no id"), (2**60 + 1, "large id"), (9, "word " * 30_000),
]


@pytest.mark.parametrize("seed", range(20))
def test_common_ends_of_any_rising_offsets(seed):
    rng = random.Random(seed)
    a, b = (sorted({*rng.sample(range(1, 500), rng.randint(0, 400)), 500}) for _ in "ab")
    if seed % 2:
        b = sorted({x for x in a if rng.random() < 0.97} | {500})
    in_a, in_b = alignment.common_ends(a, b)
    assert in_a.tolist() == [x in set(b) for x in a] and in_b.tolist() == [x in set(a) for x in b]


def plain(texts):
    """Groups and links of each text by comparing all neighbouring tokens."""
    a, b = Tokenizer.from_str(bpe.read_tokenizer()), SentencePieceProcessor(model_proto=alignment.read_piece_model())
    a.encode_special_tokens = True
    pieces, found = bpe.pieces_of(bpe.read_tokenizer()), []
    for i, text in texts:
        ia, ib = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        wa = [pieces[x] for x in ia]
        wb = [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in ib]
        if text and not b"".join(wa) == b"".join(wb) == (" " + text).encode():
            ia = ib = wa = wb = []
        groups, links, x, y, at = [], [], 0, 0, 0
        while x < len(ia):
            left, right, ea, eb = [ia[x]], [ib[y]], at + len(wa[x]), at + len(wb[y])
            links.append((ia[x], ib[y]))
            while ea != eb:
                if ea < eb:
                    x += 1
                    left.append(ia[x])
                    ea += len(wa[x])
                    # A token that starts where the other side's last one is still going on is linked to it.
                else:
                    y += 1
                    right.append(ib[y])
                    eb += len(wb[y])
                links.append((ia[x], ib[y]))
            groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            x, y, at = x + 1, y + 1, ea
        found.append((i, len(ia), len(ib), groups, links))
    return found


@pytest.mark.parametrize("block", [40, 4_000_000])
def test_all_columns(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], "doc_id long, text string, pairs int, block string")
    aligned = alignment.aligned_tokens(docs, bpe.read_tokenizer(), alignment.read_piece_model())
    got = alignment.with_pair_counts(aligned, 32_000).collect()
    found = plain(TEXTS)
    held = Counter(p for *_, links in found for p in set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    expected = [
        (i, n_a, n_b, len(groups), len(links), ";".join(groups), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links)) for i, n_a, n_b, groups, links in found
    ]
    key = lambda r: (r[0] or 0, r[5])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_digests(none, bpe.read_tokenizer(), alignment.read_piece_model()).count() == 0
