"""Document operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os

import pyarrow as pa
import pytest

import corpus_pipeline
from lakeline.llm import jaccard_join, language_id, quality_rules, sentence_pieces, source_mix, substring_dedup, token_files
from tests.llm.rows import CLASHING, documents, frame, odd_rows, words_of


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, documents()).cache()


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, odd_rows()).cache()


def test_repeated_passages_are_cut(docs, odd):
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    seen = set()
    for doc_id, text, *_ in documents():
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        assert (words_of(got[doc_id].text), got[doc_id].n_words, got[doc_id].n_removed) == (kept, len(words), sum(gone))
        assert (got[doc_id].text is None) == (text is None)
        if not sum(gone):
            assert got[doc_id].text == text
    cut = substring_dedup.remove_repeated_passages(odd, with_counts=False)
    assert cut.columns == odd.columns and cut.count() == len(odd_rows())


@pytest.mark.parametrize("doc_id", [None, 7])
def test_repeated_passages_are_cut_from_texts_that_share_an_id(spark, doc_id):
    shared = " ".join(f"w{k}" for k in range(30))
    texts = [f"{shared} {name}" for name in ("one", "two", "three")]
    rows = spark.createDataFrame([(doc_id, t) for t in [*texts, "another text"]], "doc_id long, text string")
    got = sorted(r.text for r in substring_dedup.remove_repeated_passages(rows).collect())
    whole = [t for t in got if t in texts]
    assert len(whole) == 1 and got == sorted(["another text", *(t if t in whole else t.split()[-1] for t in texts)])


def _ngram_links() -> dict[int, set[int]]:
    sets = {}
    for doc_id, text, *_ in documents():
        words = words_of(text)
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return {a: {b for b in sets if b != a and x and len(x & sets[b]) >= 0.8 * len(x | sets[b])} for a, x in sets.items()}


def test_near_duplicates_equal_brute_force(docs, odd):
    links = _ngram_links()
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    assert {d: r.n_links for d, r in got.items()} == {d: len(x) for d, x in links.items()}
    for doc_id, row in got.items():
        group, open_ids = {doc_id}, [doc_id]
        while open_ids:
            new = links[open_ids.pop()] - group
            group |= new
            open_ids += new
        assert (row.component_id, row.kept) == (min(group), doc_id == min(group))
    rows = jaccard_join.near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows()) and all(r.kept and r.n_links == 0 for r in rows if r.doc_id is None)


def test_quality_measures_and_verdicts(docs, odd):
    judged = quality_rules.judge_quality(docs)
    assert judged.columns[:-1] == docs.columns
    got = {r.doc_id: r[-1] for r in judged.collect()}
    for doc_id, text, *_ in documents():
        words, text = words_of(text), text or ""
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        measures = (len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[doc_id])[:5] == measures
        assert got[doc_id].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert all(got[k].kept for k in range(25))
    assert quality_rules.keep_good_documents(odd).columns == odd.columns
    for table in (docs, odd):  # rules may be tried in any order, and measures left out
        verdicts = quality_rules.judge_quality(table)
        kept = sorted(r.text for r in verdicts.filter(f"{verdicts.columns[-1]}.kept").collect())
        assert sorted(r.text for r in quality_rules.keep_good_documents(table).collect()) == kept
    assert quality_rules.rule_order(docs, "text") == quality_rules.rule_order(docs.repartition(3), "text")


@pytest.mark.parametrize("text,kept", [
    ("plain words in a short but honest text that says something real", True),
    ("## $$ %% || ** && ## $$ %% || ** && words here", False),
    ("LOUD!! WORDS!! ALL!! THE!! TIME!! AND!! NOTHING!! ELSE!! TO!! SAY!! HERE!!", False),
])
def test_quality_rules_reject_junk(spark, text, kept):
    df = spark.createDataFrame([(text,)], "text string")
    assert quality_rules.judge_quality(df).first().quality.kept == kept


def test_mix_meets_its_targets(spark, docs, odd):
    rows = [(k, "word " * (1 + k * 7 % 90), "en", f"s{k % 4}" if k % 3 else "s0", 1) for k in range(1500)]
    taken = source_mix.copies_to_take(frame(spark, rows)).collect()
    by_source = collections.defaultdict(int)
    for r in taken:
        by_source[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 3
    targets = {r.source: r.target for r in taken}
    assert abs(sum(targets.values()) - sum(r.size for r in taken)) < 1e-6 * len(taken)
    assert all(abs(by_source[s] - t) <= 0.02 * t for s, t in targets.items())
    mixed = source_mix.mix_sources(odd)
    assert mixed.columns == odd.columns
    assert sorted(r.doc_id or -1 for r in mixed.collect()) == sorted(r.doc_id or -1 for r in source_mix.mix_sources(odd).collect())


@pytest.mark.parametrize("id_of", [lambda k: k if k % 2 else None, lambda k: k % 7, lambda k: k])
def test_mixed_rows_meet_the_targets_whatever_their_ids(spark, id_of):
    rows = [(id_of(k), " ".join(f"w{k % 400}" for _ in range(1 + k * 7 % 90)), "en", f"s{k % 4}" if k % 3 else "s0", 1) for k in range(1500)]
    rows += [rows[5]] * 40  # equal rows
    docs = frame(spark, rows)
    targets = {r.source: r.target for r in source_mix.copies_to_take(docs).select("source", "target").distinct().collect()}
    words = collections.Counter()
    for r in source_mix.mix_sources(docs).collect():
        words[r.source] += len(words_of(r.text))
    assert all(abs(words[s] - t) <= 0.02 * t for s, t in targets.items())


def test_source_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 990)], "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got["a"] == 30 and abs(got["b"] - 1970 * 2 / 3) < 1e-6 and abs(got[None] - 1970 / 3) < 1e-6


def test_pieces_equal_the_library_and_decode_back(docs):
    model = sentence_pieces.default_model()
    library = sentence_pieces.PieceEncoder(model).model
    for giant in (1000, 100_000):  # with and without texts that are encoded in chunks
        encoded = sentence_pieces.encode_pieces(docs, model, giant_chars=giant, chunk_chars=700)
        got = sentence_pieces.decode_pieces(encoded, model).collect()
        assert len(got) == len(documents())
        for r in got:
            assert r.token_ids == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_pieces_of_texts_with_the_space_mark():
    encoder = sentence_pieces.PieceEncoder(sentence_pieces.default_model())
    texts = ["load ▁▂▃▁  high", "▁", "▁ a▁b ▁▁", None, "a ▁ ▁   b"]
    ids, counts = encoder.encode(pa.array(texts))
    expected = [encoder.model.encode(t or "") for t in texts]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]


def test_token_files_read_back(spark, odd, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(odd, f"{scratch_dir}/tokens", path)
    got = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    library = token_files.LowerCaseEncoder(path).tokenizer
    lengths = collections.defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        lengths[doc_id].append(len(library.encode(text or "", add_special_tokens=False).ids) + 1)
    at, last = 0, -1
    for r in got:
        assert r.start == at and (r.id is None or r.id >= last)
        lengths[r.id].remove(r.n_tokens)
        at, last = at + r.n_tokens, last if r.id is None else r.id
    assert not any(lengths.values())


@pytest.mark.parametrize("texts", [
    # Made up for the test: a chat turn with marks like those of special tokens, next to plain prose.
    ["<|user|> Hello There<|endoftext|>", "Hello World, HELLO. Ünder ÜBER", None, "<|ENDOFTEXT|> Paris"],
    ["J\u030cE H\u0331 T\u0308 W\u030a Y\u030a A\u0301b", "Café CAFÉ"],
])
def test_token_ids_equal_the_library(texts):
    encoder = token_files.LowerCaseEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]


def test_languages_of_held_out_texts(spark, data_dir, odd):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("length(text) > 100")
    profiles = language_id.learn_profiles(docs.filter("doc_id % 2 = 0"))
    rows = language_id.identify_language(docs.filter("doc_id % 2 = 1").select("lang", "text"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    found = language_id.identify_language(odd, profiles).collect()
    assert {r.lang_pred for r in found if r.n_chars is None} == {"und"} and all(0 <= r.score <= 1 for r in found)


def test_every_stage_takes_odd_and_empty_tables(spark, odd):
    for rows in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, "")
            columns = [c for c in rows.columns if c != "token_ids"] + ["token_ids"] if name == "token ids" else rows.columns
            assert out.columns == columns, name
            assert (out.count() > 0) == (rows is odd), name


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abc"]
    rows = [(5, texts[0]), (5, texts[0]), (5, texts[1]), (3, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter([rows[0], rows[3], rows[5], *rows[7:]])


def test_empty_tables(spark, odd, scratch_dir):
    none = odd.select(*[c for c in odd.columns if c not in CLASHING]).limit(0)
    assert language_id.identify_language(none, language_id.learn_profiles(none)).count() == 0
    token_files.write_token_files(none, f"{scratch_dir}/none", os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_kept_words_digest(spark, scratch_dir):
    spark.createDataFrame([(1, " a\x0bb\n c ", "en", "s", 1), (2, None, "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in substring_dedup.repeated_passages(spark, scratch_dir).collect()}
    assert got == {1: hashlib.sha256(b"a b c").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
