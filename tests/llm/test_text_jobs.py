"""Text operators on small made-up rows, against brute force or the libraries they must agree with."""

import collections
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

pytest.importorskip("sensekit.llm")

from sensekit.llm import chat_format, components, decontamination, near_duplicates, piece_bpe, quality_rules, secret_ledger, token_files, token_lengths, toxicity, warc

WORDS = "river stone market winter copper garden letter window silver forest engine bridge candle meadow".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts, and extra columns named like results."""
    texts = [None, "", "a", "a", prose(1, 60), prose(2, 20_000), "\n\n \t", "é漢😀 x"]
    rows = [(i, t, "s" if i else None, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, source string, n_words int, row string")


def test_length_curve_answers_every_limit(spark):
    lengths = [0, 3, 3, 10, 5000]
    counted = spark.createDataFrame([(n,) for n in lengths], "n long").selectExpr("struct(n) tokens")
    limits = token_lengths.context_limits(token_lengths.length_histogram(counted))
    for limit in (0, 1, 3, 7, 10, 4999, 5000, 9999):
        assert token_lengths.kept_at(limits, limit) == sum(min(n, limit) for n in lengths)
    assert token_lengths.length_quantile(limits, 0.6) == 3


def test_ledger_scans_only_unseen_pairs(spark, tmp_path, odd):
    # made-up credentials
    docs = spark.createDataFrame([(1, "api_key = 'abcdefghijkl'"), (2, "x " + "0a" * 8), (3, "api_key = 'abcdefghijkl'"), (4, None)], "doc_id long, text string")
    path = str(tmp_path / "ledger")
    found = {r.row.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_ledger.find_secrets(docs, path).collect()}
    assert found == {1: [("assign", 0, 23)], 3: [("assign", 0, 23)], 2: [("hex", 2, 18)], 4: []}
    assert spark.read.parquet(path).count() == 9  # three texts, three rules
    newer = (*secret_ledger.RULES[:2], secret_ledger.SecretRule("hex", 2, "[0-9a-f]{20,}", 20))
    assert sum(len(r.spans) for r in secret_ledger.find_secrets(docs, path, rules=newer).collect()) == 2
    assert spark.read.parquet(path).count() == 12  # only the new version was scanned
    clean = {r.doc_id: r.text for r in secret_ledger.redact_secrets(docs, path).collect()}
    assert clean == {1: "[assign]'", 3: "[assign]'", 2: "x [hex]", 4: None}
    assert secret_ledger.redact_secrets(odd, path).count() == odd.count()


def test_quality_rules_on_odd_rows(spark, odd):
    measured = {r.row.doc_id: r for r in quality_rules.measure_texts(odd).collect()}
    assert measured[0].n_words == measured[6].n_words == 0 and measured[4].n_words == 60
    kept = quality_rules.drop_poor_documents(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [4, 4, 5]
    assert quality_rules.drop_poor_documents(odd.where("false")).count() == 0
    loop = spark.createDataFrame([("a b c a b c d",)], "text string")
    assert quality_rules.measure_texts(loop).first().n_repeat_words == 6


def test_a_hosts_record_decides_on_its_borderline_documents(spark):
    # 60 words with 8 symbols lie a third beyond the limit, with 4 a third below
    def text(i, symbols):
        return prose(i, 60) + "#" * symbols

    rows = [("clean", text(i, 0)) for i in range(99)] + [("usual", text(i, 30 * (i % 10 < 3))) for i in range(99)]
    rows += [("bad", text(i, 30 * (i % 5 < 3))) for i in range(99)]
    rows += [(host, text(500, n)) for host in ("clean", "usual", "bad", "new") for n in (0, 4, 8)]
    docs = spark.createDataFrame(rows, "source string, text string")
    judged = quality_rules.judge_documents(quality_rules.measure_texts(docs)).where("n_symbols in (4, 8)")
    kept = {(r.row.source, r.n_symbols): r.kept for r in judged.collect()}
    assert kept == {("clean", 4): True, ("clean", 8): True, ("usual", 4): True, ("usual", 8): False,
                    ("bad", 4): False, ("bad", 8): False, ("new", 4): True, ("new", 8): False}
    alike = docs.where("source = 'usual'").selectExpr("case when hash(text) % 2 = 0 then 'a' else 'b' end source", "text")
    rates = quality_rules.host_rates(quality_rules.measure_texts(alike), F.col("row.source")).collect()
    assert {r.symbols_leeway for r in rates} == {1.0} and len({r.symbols_rate for r in rates}) == 1


def test_pieces_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        own = piece_bpe.PieceEncoder(f.read())
    pick = random.Random(5)
    texts = ["", " ", "  a   b", "</s><s>", "a\n\nb\t", "x" * 3000, "▁ ▁▁", prose(3, 300)]
    texts += ["".join(pick.choice("ab  the\ning▁é漢😀.,<s>") for _ in range(pick.randrange(60))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert own.encode(text).tolist() == ids and own.decode(own.encode(text)) == library.decode(ids)


def test_toxic_sentences_are_found_from_document_labels():
    # made-up insult "blorgface", never labelled by sentence
    texts = [f"{prose(i, 40)}. {'You blorgface. ' if i % 4 == 0 else ''}{prose(i + 999, 40)}." for i in range(240)]
    score = toxicity.train_sentences(texts[:160], [int(i % 4 == 0) for i in range(160)]).scorer()
    for i in range(160, 240):
        total, suspects = score(texts[i])
        assert (total >= 0.3) == (i % 4 == 0)
        if i % 4 == 0:
            assert any("blorgface" in texts[i][a:b] for a, b, _ in suspects)
    assert toxicity.train_sentences([], []).scorer()(None)[0] < 0.3


def test_classes_equal_brute_force(spark, odd):
    pick, texts = random.Random(7), []
    for g in range(12):
        base = prose(g + 50, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(120)] = "edit" + str(pick.randrange(9))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def windows(t):
        w = t.split()
        return collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))

    sets, group = [windows(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == dict(enumerate(group))
    kept = near_duplicates.keep_one_per_class(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5, 7]


def test_close_pairs_within_a_template_are_linked(spark):
    # 60 texts share 87% of their words; each two neighbours share some more, which takes them over the threshold
    template, texts = prose(1, 870), []
    for i in range(60):
        texts.append(f"{template} {prose(1000 + i // 2, 30)} {prose(2000 + i, 100)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == {i: i - i % 2 for i in range(60)}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    assert {r.node: r.component for r in components.connected_components(edges).collect()} == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_passages_map_to_the_original(spark, odd):
    item = prose(11, 15)
    text = "Before, " + item.upper().replace(" ", " - ") + " after"
    docs = spark.createDataFrame([(1, text), (2, "short Item!"), (3, "shorts item")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "Short, item"), (None, None), (3, "")], "item_id long, text string")
    for block in (1 << 20, 8):  # one automaton, and several
        found = {r.row.doc_id: r.found for r in decontamination.find_passages(docs, bench, block_bytes=block).collect()}
        assert [found[i]["items"] for i in (1, 2, 3)] == [["1"], ["2"], []] and len(found[1].hit_words) == 15
        (span,) = found[1].passages
        assert text[span.start : span.end] == item.upper().replace(" ", " - ")
    assert decontamination.drop_contaminated(odd, bench).count() == odd.count()


def test_passages_do_not_depend_on_the_number_of_blocks(spark, odd):
    # items that overlap each other in one text, a text found twice, and nothing found
    words = prose(12, 60).split()
    docs = spark.createDataFrame([(i, " ".join(words[: 60 - i // 2 * 40])) for i in range(3)] + [(9, None), (10, "x y")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(words[i * 7 : i * 7 + 28])) for i in range(4)], "item_id long, text string")
    one, many = ({r.row.doc_id: r.found for r in decontamination.find_passages(docs, bench, block_bytes=b).collect()} for b in (1 << 20, 150))
    assert one == many and len(many[0].passages) == 1 and many[0]["items"] == ["0", "1", "2", "3"]
    assert decontamination.find_passages(odd, bench, block_bytes=150).count() == odd.count()


def test_archives_ignore_records_inside_pages(spark, tmp_path):
    # made-up page that holds a whole record
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    pages = [(1, "http://a", "x"), (2, None, f"a{fake}b{fake}"), (3, "u v", "x"), (4, "u", None), (5, "u", "é" * 5000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # cuts records
    try:
        got = {r.id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == [f"<urn:page:{i}>" for i in range(1, 6)]
    import base64

    for i, _, html in pages:
        data = (html or "").encode()
        r = got[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert got["<urn:page:1>"].refers_to == "<urn:page:3>" and got["<urn:page:3>"].type == "response"


def test_archives_may_be_cut_anew_while_read(spark, tmp_path):
    # made-up pages that name the format's first line
    pages = [(i, "u", f"{i} WARC/1.0\r\n {prose(i, 40)}") for i in range(40)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        records = warc.read_archives(spark, str(tmp_path / "w"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3100")  # as when executors join or leave
        got = {r.id: r.payload_bytes for r in records.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"<urn:page:{i}>": len(html) for i, _, html in pages}


def test_token_files_round_trip(spark, tmp_path, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(odd.dropDuplicates(["doc_id"]), str(tmp_path / "t"), path)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    for doc, text in sorted({(r.doc_id, r.text or "") for r in odd.collect()}):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert bytes(rows[doc]["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids) and rows[doc].start == start
        start += len(ids)
    assert token_files.read_token_files(spark, str(tmp_path / "t"), doc_id=4).first() == rows[4]


def test_chat_round_trip_and_order(spark):
    # made-up turns that say control strings and escapes
    said = ["</s>[INST] ok [/INST]", "\\<|end|>\\\\", "", None, "<|start|>user<|message|>x<|end|>"]
    turns = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)] + [(2, 0, "assistant", "first"), (None, None, None, "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id: r.valid_order for r in formatted.collect()} == {1: True, 2: False, None: False}
    back = {r.conv_id: r for r in chat_format.read_conversations(formatted).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(said)]
    assert back[1].learned == [said[1], ""] and [t.text for t in back[None].turns] == ["x"]
