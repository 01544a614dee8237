"""Operators on one document at a time: quality, languages, likelihood, BPE."""

import math
import os
from collections import Counter

import pytest
import tiktoken

from rateloom.llm import bpe, language, lattice, quality
from rateloom.llm.common import in_fold
from tests.llm.conftest import rows

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def repeated_by_hand(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(found)


@pytest.mark.parametrize("words", [
    [], WORDS, ["a"] * 7, WORDS + WORDS, WORDS[:6] + ["x"] + WORDS[:6], ["a", "b"] * 6, WORDS[:5] * 3,
])
def test_repeated_words_match_their_definition(words):
    assert quality.measure(" ".join(words).encode())[4] == repeated_by_hand(words)


def test_quality_ledger_on_odd_rows(documents):
    good = " ".join(WORDS)
    docs = documents((1, good), (1, good), (2, None), (3, ""), (None, "é ## x\n\nx\nx"))
    found = quality.ledger(docs.withColumn("n_words", docs.doc_id))
    few, symbols = quality.rule_bit("few_words"), quality.rule_bit("symbols")
    short = quality.rule_bit("short_words")
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "failed_rules") == sorted([
        (1, 12, 51, 0, 0, 0), (1, 12, 51, 0, 0, 0), (2, 0, 0, 0, 0, few), (3, 0, 0, 0, 0, few),
        (None, 5, 6, 2, 1, few | symbols | short)], key=repr)
    assert quality.judge(docs.limit(0)).count() == 0


def test_ablation_counts_what_each_rule_removes(documents):
    docs = documents((1, "a few words"), (2, "A " * 30), (3, " ".join(WORDS)))
    found = {r.rule: (r.failed, r.alone) for r in quality.ablation(quality.ledger(docs), quality.BASE).collect()}
    assert found == {"few_words": (1, 1), "repeated_passages": (1, 1)}


ENGLISH = "the house on the hill is where they thought that this would be the end of the other story "
SPANISH = "la casa de la colina es donde pensaban que esto sería el final de la otra historia del año "


def test_languages_of_held_out_and_mixed_texts(documents):
    docs = documents(*((2 * i + k, text[i:] + text, lang, None) for i in range(24)
                       for k, (text, lang) in enumerate([(ENGLISH, "en"), (SPANISH, "es")])))
    found = language.predict(docs.union(documents(
        (100, None), (101, ""), (102, "12 + 3"), (103, (ENGLISH + SPANISH * 2) * 3))))
    by_id = {r.doc_id: r for r in found.collect()}
    assert [by_id[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert by_id[103].lang_pred == "es" and len(by_id[103].languages) == 2
    assert 0.5 < by_id[103].score < 0.8
    held_out = docs.join(found.where("held_out").select("doc_id", "lang_pred"), "doc_id").collect()
    assert len(held_out) > 5 and {r.lang for r in held_out} == {"en", "es"}
    assert all(r.lang == r.lang_pred for r in held_out)
    model = language.learn(docs)
    assert model.mixture(ENGLISH.upper().encode())[0][0] == "en"


def test_nothing_learned_means_undetermined(documents):
    assert rows(language.predict(documents((1, "words"))), "lang_pred", "score") == [("und", 0.0)]


def test_lattice_sums_over_all_segmentations():
    pieces = lattice.Pieces({p: math.log(w) for p, w in
                             {"▁": .1, "▁a": .2, "a": .1, "b": .2, "ab": .1, "<0xC3>": .1, "<0xA9>": .2}.items()})
    words = lattice.Lattice(pieces)
    # ▁|a|b, ▁a|b, ▁|ab
    assert math.exp(words.log_probability("ab")) == pytest.approx(.1 * .1 * .2 + .2 * .2 + .1 * .1)
    assert math.exp(words.log_probability("é")) == pytest.approx(.1 * .1 * .2)
    used = Counter()
    for piece, times in words.expected("ab"):
        used[piece] += times
    assert used["▁"] + used["▁a"] == pytest.approx(1)
    assert used["ab"] == pytest.approx(.01 / .052)


def test_a_word_scores_the_same_after_any_other():
    pieces = lattice.load_pieces(lattice.default_vocabulary())
    words = lattice.Lattice(pieces)
    for word in ["", "the", "there", "then", "then", "th", "漢字", "漢", "a" * 500, "other", "the"]:
        assert words.log_probability(word) == lattice.Lattice(pieces).log_probability(word)


def test_scores_match_counts_by_hand(spark, documents):
    texts = {i: t for i, t in enumerate(["The cat sat", "the  CAT\nran", None, "", "dogs ran", "a cat", "é cat", "zebra"])}
    docs = documents(*texts.items(), (1, texts[1]))
    held = {r[0] for r in docs.where(in_fold("doc_id", 7, 2)).select("doc_id").collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in texts.items()}
    learned = Counter(w for i in [*texts, 1] if i not in held for w in tokens[i])
    n, v = learned.total(), len(learned)
    found = lattice.score_texts(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted([*texts, 1])
    for r in found:
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(tokens[r.doc_id]), n)
        assert r.n_known == sum(learned[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in tokens[r.doc_id]))
        assert r.score < 0


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoding_equals_the_public_library_and_decodes(documents):
    texts = ["", "it's  we'll 'twas ''s x's's", "  two\n\n three \t", "漢字 ½²\u3000é!?…", "\x1c\x85 a", "ab" * 400, None]
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(*enumerate(texts)).withColumnRenamed("lang", "ids")
    for r in bpe.decode(bpe.encode(docs)).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text)
        assert r.decoded.decode() == text


def test_long_and_short_pieces_merge_alike():
    tokenizer = bpe.Tokenizer(bpe.load_ranks(bpe.default_ranks_file()))
    for piece in (b"thingsandmorethings", b"aaaaaaaaaaa", b"qzxvkjw" * 9):
        assert tokenizer._merge_long(piece) == tokenizer.merge(piece)
