"""Token operators against the tokenizers library on the same texts."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tests.llm.samples import SCHEMA, odd_rows
from tokenizers import Tokenizer

from shelfline.llm import bpe, perfect_hash, token_counts, token_files

TEXTS = ["Hello,  WORLD's <|endoftext|> foo123 ΑΣ ΟΔΟΣ", "İstanbul \x1c \x85 x́ a\xa0b", "漢字 👍🏽 I'VE it'll", "a" * 70 + "!" * 30,
         "", " \n", "Plain. Words, here"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_encoding_and_decoding_match_the_library(library):
    with open(bpe.default_tokenizer()) as f:
        pairs = bpe.BytePairs(f.read())
    for text in TEXTS:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text.encode()).tolist() == ids
        assert pairs.decode(np.array(ids, "<u4")) == library.decode(ids, skip_special_tokens=False)


def test_only_words_other_than_latin_letters_and_marks_need_the_tokenizers_rules(library):
    with open(bpe.default_tokenizer()) as f:
        pairs = bpe.BytePairs(f.read())
    rules, asked = pairs.parts, []

    class Watched:
        pre_tokenizer = rules.pre_tokenizer

        class normalizer:
            @staticmethod
            def normalize_str(text):
                asked.append(text)
                return rules.normalizer.normalize_str(text)

    pairs.parts = Watched
    letters = [chr(c) for c in range(0x180) if chr(c).isalpha() and chr(c) not in "ªµºİ"]
    text = " ".join(["Größe&&& größe*** NAÏVE!! L'été, Čaj. Ελλάς", *letters, *(f"a{c}{c}É.{c.upper()}" for c in "éß"),
                     *(f"É{c}a{c}" for c in letters), f"ÿ{bpe.MARKS}"])
    assert pairs.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids
    assert asked == ["&&&", "***", "!!", "L'été,", ".", "Ελλάς", "aééÉ.É", "aßßÉ.SS", bpe.MARKS]


def test_words_with_marks_need_their_letters_encoded_once(library):
    with open(bpe.default_tokenizer()) as f:
        encoder = token_files.WordEncoder(f.read())
    own, asked = encoder.tokenizer, []

    class Watched:
        model = own.model

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return own.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    texts = ["Retail&&& retail*** RETAIL!! (retail) it's retail'", *TEXTS, f"a{token_files.MARKS} Ab'{token_files.MARKS}"]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(t for t in asked if "retail" in t.lower()) == ["(retail)", "retail'"]


def test_digests_and_ids_of_odd_rows(spark, library):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    found = bpe.token_digests(docs).collect()
    assert len(found) == docs.count()
    texts = {r[0]: r[1] or "" for r in odd_rows()}
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    assert bpe.with_token_ids(docs).columns == ["doc_id", "row", "size", "ids", "n_tokens"]
    assert bpe.token_digests(docs.limit(0)).count() == 0


def test_edited_trees_count_like_whole_texts(library):
    with open(bpe.default_tokenizer()) as f:
        encoder = token_files.WordEncoder(f.read())

    def count(parts):
        return [len(ids) // encoder.width for ids in encoder.encode([p.encode() for p in parts])]

    rng = random.Random(5)
    for size in (0, 4, 600, 2500) * 5:
        text = "".join(rng.choices("ab  \n,é", k=size))
        tree = token_counts.SegmentTree(text, count)
        for _ in range(5):
            start = rng.randint(0, size + 2)
            end, new = start + rng.choice([0, 1, 700]), "".join(rng.choices("ab ", k=rng.randint(0, 5)))
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text == text
            assert tree.tokens[1] == len(library.encode(text, add_special_tokens=False).ids)


def test_edit_encodes_only_what_it_touches(spark):
    docs = spark.sql("""SELECT 1 AS doc_id, repeat('some words ', 5000) AS text, array(named_struct(
        'start', 20000, 'end', 20005, 'replacement', 'new')) AS edits UNION ALL SELECT 2, NULL, NULL""")
    changed, empty = token_counts.edited_token_counts(docs).orderBy("doc_id").collect()
    assert changed.n_encoded < 1500 and changed.n_chars == 55000 - 2
    assert (empty.n_tokens, empty.n_encoded) == (0, 0)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).choice(10**9, 5000, replace=False)
    index = perfect_hash.build(keys)
    assert sorted(perfect_hash.numbers(index, keys)) == list(range(5000))


def test_token_files_give_back_every_document(spark, library, tmp_path):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = token_files.token_file_report(docs).collect()
    start = 0
    for row, (key, text, *_) in zip(sorted(found, key=lambda r: r.start),
                                    sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.token_file_report(docs.limit(0)).count() == 0
    token_files.write_token_files(docs, str(tmp_path / "files"))
    picked = token_files.read_token_files(spark, str(tmp_path / "files"), [4, 7, 99]).collect()
    assert sorted(r.doc_id for r in picked) == [4, 4, 7]
