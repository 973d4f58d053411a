"""Operators that compare a text with the whole corpus, on small made-up rows, against brute force."""

import collections
import hashlib
import os
import random
import re

import pytest

pytest.importorskip("sensekit.llm")

import numpy as np

from sensekit.llm import repeated_passages, term_divergence, token_alignment, token_files, token_lengths


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(seed, n, characters):
    pick = random.Random(seed)
    return ["".join(pick.choice(characters) for _ in range(pick.randrange(60))) for _ in range(n)]


def test_places_seen_before():
    pick = random.Random(3)
    for characters in ("ab", "a", "ab\x00") * 15:
        base = "".join(pick.choice(characters) for _ in range(pick.randrange(1, 400)))
        parts = [base[pick.randrange(len(base)) :] + "".join(pick.choice(characters) for _ in range(pick.randrange(200))) for _ in range(5)]
        data = b"".join(part.encode() + b"\xff" for part in parts)
        found, seen = repeated_passages.seen_before(np.frombuffer(data, np.uint8)), set()
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if b"\xff" not in string:
                assert found[i] == (string in seen)
                seen.add(string)


def test_repeats_equal_brute_force(spark):
    pick = random.Random(8)
    passage, line = ("".join(pick.choice("abcdefgh ") for _ in range(n)) for n in (400, 99))
    texts = [None, "", "é" * 120, line, line, " " * 500]
    for i in range(60):
        own = "".join(pick.choice("abcdefgh é") for _ in range(pick.randrange(300)))
        texts.append(own + passage[pick.randrange(200) : pick.randrange(200, 400)] + own[: pick.randrange(1, 300)] + line)
    texts += texts[6:9]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[10], (None, texts[11], "x"), (None, None, None)], "doc_id long, text string, kept string")
    seen, want = set(), {}
    for doc, text in [(None, texts[11]), *enumerate(texts)]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        spans = int((np.diff(np.concatenate([[0], gone, [0]]).astype(int)) == 1).sum())
        want[doc] = len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()
    got = repeated_passages.remove_repeats(docs).where("doc_id is not null or n_bytes > 0").collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id]
        assert r.kept_sha256 == hashlib.sha256(want[r.doc_id][3]).hexdigest()
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0


def test_long_texts_and_common_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "LONG_TEXT", 300)
    pick = random.Random(2)
    passage = "".join(pick.choice("abcdef") for _ in range(250))
    texts = [f"{''.join(pick.choice('uvwxyz') for _ in range(200))}{passage}{i:05d}" for i in range(60)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.doc_id > 0, r.n_removed) for r in found.collect() if r.doc_id in (0, 1, 30)} <= {(False, 0), *((True, n) for n in range(250, 260))}


def test_skyband_keeps_what_few_dominate():
    pick = np.random.default_rng(1)
    n, lang_n, name = pick.integers(0, 30, 1500), pick.integers(0, 30, 1500), pick.permutation(1500)
    dominated = [((n >= n[i]) & (lang_n <= lang_n[i]) & (name < name[i])).sum() for i in range(1500)]
    assert (term_divergence.in_skyband(n, lang_n, name, 7) == (np.array(dominated) < 7)).all()


def test_sources_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(term_divergence, "CELLS", 16)
    pick, words = random.Random(5), [a + b for a in "abcdéz" for b in "xyzÉ"]
    rows = [(" ".join(pick.choices(words, range(1, 25), k=30)).upper() if i % 3 else None, pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "", None])) for i in range(150)]
    rows += [("once", "fr", "s1"), ("", "fr", "s9")]
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    want = set()
    for lang, source in counts:
        common = [t for t, n in docs[lang].items() if n >= 10]
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in common) + 5 * len(common)) for t in common} for (of, s), c in counts.items() if of == lang}
        whole = sum((c for (of, _), c in counts.items() if of == lang), collections.Counter())
        usual = {t: 1 + 10**9 * (whole[t] + 5) // (sum(whole[x] for x in common) + 5 * len(common)) for t in common}
        own = share.pop(source)
        pairs = sorted((-sum(abs(own[t] - other[t]) for t in common), s) for s, other in share.items())
        terms = sorted((usual[t] - own[t], t.encode()) for t in common if counts[lang, source][t] and own[t] > usual[t])[:50]
        want |= {(lang, source, "pair", s, -v, i + 1) for i, (v, s) in enumerate(pairs)}
        want |= {(lang, source, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(terms)}
    frame = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", term_divergence.F.lit("x"))
    assert {tuple(r) for r in term_divergence.audit_sources(frame, min_documents=10).collect()} == want
    assert term_divergence.audit_sources(frame.where("false")).count() == 0


def test_alignment_equals_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    with open(paths[0], "rb") as one, open(paths[1], "rb") as other:
        aligner = token_alignment.Aligner(one.read(), other.read())
    texts = [None, "", " ", "a ", "\n", "▁", "x▁y", "<|endoftext|></s>", "a  b", " \x00 a", *made_up_texts(4, 800, "ab  the\ning\té漢😀.,'s 12 \x1c <s>")]
    links_of, counts, want = {}, collections.Counter(), {}
    for i, text in enumerate(texts):
        data = f" {text or ''}".encode()
        sides = [a.encode(data.decode(), add_special_tokens=False).ids, b.encode(text or "")]
        tokens = [[table[t] for t in ids] for table, ids in zip((aligner.a_bytes, aligner.b_bytes), sides)]
        if not text or any(b"".join(t) != data for t in tokens):
            want[i] = (0,) * 6 + ("",)
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in tokens]
        groups, start = [], 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, at) if start < e <= end) for ids, at in zip(sides, ends)))
            start = end
        spans = [[(e - len(t), e, i) for t, e, i in zip(*side)] for side in zip(tokens, ends, sides)]
        links_of[i] = [(x, y) for s, e, x in spans[0] for u, v, y in spans[1] if max(s, u) < min(e, v)]
        counts.update(links_of[i])
        want[i] = len(sides[0]), len(sides[1]), len(groups), len(links_of[i]), hashlib.sha256(";".join(groups).encode()).hexdigest()
    top = collections.Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    for i, links in links_of.items():
        want[i] = *want[i][:4], sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links), want[i][4]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, chunk int").repartition(3)
    assert {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(docs, *paths).collect()} == want
    assert token_alignment.align_documents(docs.where("false"), *paths).count() == 0


def test_word_ids_equal_the_library():
    from tokenizers import Tokenizer

    with open(tokenizer("word_bpe_49k.json"), "rb") as f:
        data = f.read()
    own, library = token_files.WordIds(data), Tokenizer.from_str(data.decode())
    for text in ["a<|endoftext|>b", "'S 'LL", *made_up_texts(1, 5000, "aAbBzZ  'sStTrReE019éÉßÿ×÷ªµİſσΣ.,!<|>\n\té́漢😀 x")]:
        assert own.encode(text) == np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
    with open(tokenizer("byte_bpe_50k.json"), "rb") as f, pytest.raises(ValueError):
        token_files.WordIds(f.read())


def test_token_counts_with_long_white_space(spark, monkeypatch):
    import tiktoken

    texts = ["x" + " " * 2_000_000 + "y", None, "", "a b"]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, tokens int")
    counted = token_lengths.count_tokens(docs, tokenizer("byte_bpe_50k.tiktoken"))
    assert [r.tokens.n for r in counted.collect()][1:] == [0, 0, 2] and counted.first().tokens.n > 1000
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {token_lengths.base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    usual, whole = (tiktoken.Encoding(p, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (token_lengths.PATTERN, token_lengths.WHOLE))
    monkeypatch.setattr(token_lengths, "LONG_SPACE", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    for text in made_up_texts(6, 5000, "ab     \n\n\t\x1c\x85 é'"):
        assert token_lengths.text_length(text, usual, whole) == len(usual.encode_ordinary(text))


def test_wide_rows_are_stored_in_small_groups(spark):
    import os

    import pyarrow.dataset as ds
    from sensekit.llm.storage import WIDE_ROWS, stored

    rows = spark.createDataFrame([(i, bytearray(os.urandom(1 << 20))) for i in range(40)], "id int, data binary").coalesce(1)
    files = ds.dataset(stored(rows, "wide", **WIDE_ROWS).inputFiles()[0].removeprefix("file://"))
    assert max(group.num_rows for part in files.get_fragments() for group in part.row_groups) < 20
