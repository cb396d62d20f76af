"""Links and groups against a plain count over the public libraries' tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulseboard.llm.byte_pairs import BytePairEncoder
from pulseboard.llm.token_links import PieceEncoder, aligned, link_counts, linked_documents


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    """For each text: n_a, n_b, n_groups, n_links, groups, n_best, count_sum."""
    left = Tokenizer.from_file(files[0])
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=files[1])
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    found, count = [], Counter()
    for text in texts:
        if not text:
            found.append(None)
            continue
        a = left.encode(" " + text, add_special_tokens=False)
        b = right.encode(text)
        a_bytes = [bytes(map(byte_of.get, t)) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(right.id_to_piece, b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            found.append(None)
            continue
        a_ids = a.ids
        links, groups, i, j, x, y, first = [], [], 0, 0, 0, 0, (0, 0)
        while i < len(a_bytes):
            links.append((a_ids[i], b[j]))
            a_end, b_end = x + len(a_bytes[i]), y + len(b_bytes[j])
            if a_end <= b_end:
                i, x = i + 1, a_end
            if b_end <= a_end:
                j, y = j + 1, b_end
            if a_end == b_end:
                groups.append(",".join(map(str, a_ids[first[0]:i])) + "|" + ",".join(map(str, b[first[1]:j])))
                first = i, j
        count.update(set(links))
        found.append((len(a_ids), len(b), len(groups), len(links), ";".join(groups), links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(*f[:5], sum(count[x] == best[x[0]] for x in f[5]), sum(count[x] for x in f[5])) if f else (0, 0, 0, 0, "", 0, 0) for f in found]


def digests(rows):
    return [(*r[:4], hashlib.sha256(r[4].encode()).hexdigest() if r[4] else "", *r[5:]) for r in rows]


def test_odd_texts(spark, files):
    rng = random.Random(2)
    texts = [None, "", " ", "a ", "  a  b", "▁x", "<s> </s> <|endoftext|> <unk> <0x41>", "\U0001f642é中", "a\0b", "x" * 3000, "\n\n a\tb"]
    texts += ["".join(rng.choice("  '\nabster1.é\U0001f642▁" if k % 9 == 0 else "  '\nabster1.é中") for _ in range(rng.randrange(60)))
              for k in range(1500)]
    rows = [(i if i % 5 else None, t, "clash", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, groups string, run int").repartition(3)
    want = plain(texts, files)
    encoders = BytePairEncoder.from_merges(files[0]), PieceEncoder(files[1])
    key = lambda values: sorted(values, key=repr)
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for r in aligned(df, *encoders).collect()]
    assert key(got) == key((row[0], *w[:5]) for row, w in zip(rows, want))
    counted = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in link_counts(df, *encoders, buckets=7).collect()]
    assert key(counted) == key((row[0], *w) for row, w in zip(rows, digests(want)))
    assert link_counts(df.limit(0), *encoders).count() == 0


def test_whole_table(spark, sf001, files):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: w for r, w in zip(rows, digests(plain([r.text for r in rows], files)))}
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in linked_documents(spark, sf001).collect()}
    assert got == want
