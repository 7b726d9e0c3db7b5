"""Operators that judge one row at a time, against brute force, round trips and held-out pages."""

from __future__ import annotations

import os
import random
import textwrap

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldmart.llm import bpe, chat_format, license_scan, main_text, quality_rules
from fieldmart.llm.packing import WordTokenizer
from fieldmart.llm.page_blocks import page_blocks
from fieldmart.llm.page_layouts import example_pages
from fieldmart.llm.tokenizer_files import default_tokenizer
from tests.conftest import tables_dir

ODD_TEXTS = [
    "", "   ", "a  b\n \n c<|endoftext|>x   y", "\x1c \x1d", "don't we'll I'M 123abc ́e é",
    "ab" * 5000, "日本語テキスト  \t x", "　  z", "ΑΣ ΌΣΟΣ İx", "nul \x00 byte 🙂🙂",
]


def sample_texts() -> list[str]:
    import pyarrow.parquet as pq

    path = os.path.join(tables_dir("odd"), "documents.parquet")
    return [t or "" for t in pq.read_table(path, columns=["text"])["text"].to_pylist()[:300]]


def test_trie_encoding_equals_the_tokenizer_library():
    path = default_tokenizer(bpe.TOKENIZER_FILE)
    encoder, library = bpe.Encoder(path), Tokenizer.from_file(path)
    texts = ODD_TEXTS + sample_texts()
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_encoder_forgets_words_and_pairs_beyond_its_bounds(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 400, raising=False)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 400, raising=False)
    path = default_tokenizer(bpe.TOKENIZER_FILE)
    encoder, library = bpe.Encoder(path), Tokenizer.from_file(path)
    random.seed(3)
    for _ in range(60):
        # Made-up words, some of them in every text.
        text = " ".join(["owl", "jay", *("".join(random.choices("abcdefgh", k=7)) for _ in range(50))])
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) + len(encoder.older) < 600
        assert len(encoder.vocabulary.apart) < 1500


def test_decoding_equals_the_tokenizer_library_for_rows_of_any_kind():
    path = default_tokenizer(bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    # The ids 200 and 201 stand for single bytes, which are no valid text by themselves.
    rows = [None, [], [200, 201, 5], *(library.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS), None]
    expected = [None if ids is None else library.decode(ids, skip_special_tokens=False) for ids in rows]
    ids = pa.array(rows, pa.list_(pa.int32()))
    assert bpe.decoder(path).decode(ids).to_pylist() == expected
    assert bpe.decoder(path).decode(ids.slice(2, 5)).to_pylist() == expected[2:7]


def test_word_tokenizer_equals_the_tokenizer_library():
    path = default_tokenizer("word_bpe_49k.json")
    ours, library = WordTokenizer(path), Tokenizer.from_file(path)
    for text in ODD_TEXTS + sample_texts():
        expected = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == b"".join(i.to_bytes(4, "little") for i in expected)


def test_encoding_columns_handle_nulls_and_empty_tables(spark):
    path = default_tokenizer(bpe.TOKENIZER_FILE)
    df = spark.createDataFrame([(None,), ("",), ("owl owl",)], "text string")
    encoded = df.select("text", bpe.encode("text", path).alias("ids"))
    rows = encoded.select("text", "ids", bpe.decode("ids", path).alias("back")).collect()
    assert [r.back for r in rows] == ["", "", "owl owl"]
    assert encoded.where("false").count() == 0


def brute_repeated_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_counts_equal_brute_force():
    random.seed(5)
    for _ in range(200):
        words = random.choices("a b c d e".split(), k=random.randint(0, 40))
        assert quality_rules.repeated_words([w.encode() for w in words]) == brute_repeated_words(words)


def test_quality_rules_remove_lines_and_reject_what_loses_too_much(spark):
    prose = "\n".join(f"Bird{i} flew past{i} tree{i} while{i} nobody{i} watched{i} closely{i}." for i in range(9))
    menu = "\n".join(f"Home | News {i} | Shop {i} | About {i}" for i in range(40))
    rows = [(1, prose, 0, "x"), (2, prose + "\nHome | News | Shop | About", 0, "x"),
            (3, prose + "\n" + menu, 0, "x"), (4, None, None, None), (5, "", 0, "x"), (1, prose, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality string")
    kept = quality_rules.keep_clean(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, r.text, r.n_chars, r.quality) for r in kept.collect())
    assert got == [(1, prose, len(prose), "x")] * 2 + [(2, prose, len(prose), "x")]
    assert quality_rules.keep_clean(docs.where("false")).count() == 0


def test_unfinished_ends_and_wrapped_prose_are_kept():
    # Prose made up for the test.
    sentences = [f"The {k} owls of Nordheim{k} left their Tree{k} before anyone{k} saw them{k}." for k in range(12)]
    paragraph = " ".join(sentences)
    wrapped = "\n".join(textwrap.wrap(paragraph, 60))
    unclosed = "\n".join(textwrap.wrap(paragraph.replace(".", ",")[:-1] + ".", 60))
    for text in (paragraph + " Further", paragraph[:-20], wrapped, unclosed):
        judged = quality_rules.judge_text(text)
        assert judged["kept"] and judged["lost_chars"] == 0 and judged["clean_text"] == text
    heading = "Winter offers for all garden friends"
    for text in (f"{heading}\n{paragraph}", f"{paragraph}\n{heading}", f"{wrapped}\n\n{heading}"):
        assert heading not in quality_rules.judge_text(text)["clean_text"]


def test_prose_that_mentions_a_notice_is_kept():
    # Prose and notices made up for the test.
    sentences = [f"Court{k} number{k} heard{k} what{k} the{k} lawyers{k} said{k}." for k in range(12)]
    article = " ".join(sentences[:6] + ["Its privacy policy and terms of use were unclear."] + sentences[6:])
    notice = ("We use cookies to show you offers, to count visits and to learn which of our many pages "
              "you and other visitors like best on this site.")
    assert quality_rules.judge_text(article)["clean_text"] == article
    for line in (notice, "\n".join(textwrap.wrap(notice, 50)), "All rights reserved."):
        judged = quality_rules.judge_text(f"{article}\n\n{line}")
        assert judged["kept"] and judged["clean_text"] == article + "\n"


def test_chat_rendering_reads_back_exactly():
    random.seed(1)
    parts = ["<", "|", ">", "\\", "s>", "/", "[", "INST]", "x", "\n", "</s>", "<|", "|>\n", "<<SYS>>"]
    for _ in range(5000):
        turns = [("".join(random.choices(parts, k=random.randint(0, 7))),
                  "".join(random.choices(parts, k=random.randint(0, 9)))) for _ in range(2)]
        assert chat_format.read_back(chat_format.render(turns)[0]) == turns


def test_events_fold_into_final_messages(spark):
    # Chat turns made up for the test.
    log = [
        (1, 5, 2, "delta", "assistant", "wrong"), (1, 6, 2, "regenerate", "assistant", None),
        (1, 7, 2, "delta", "assistant", "He"), (1, 8, 2, "delta", "assistant", "llo"),
        (1, 1, 1, "message", "user", "hi?"), (1, 9, 1, "edit", "user", "hi!"),
        (None, 1, 1, "message", None, None),
    ]
    schema = "conv_id long, seq long, message long, kind string, role string, text string"
    events = spark.createDataFrame(log, schema)
    rows = {r.conv_id: r for r in chat_format.format_conversations(events).collect()}
    assert chat_format.read_back(rows[1].formatted) == [("user", "hi!"), ("assistant", "Hello")]
    span = rows[1].loss_spans[0]
    assert rows[1].formatted[span.start : span.end] == "Hello"
    assert chat_format.read_back(rows[None].formatted) == [("", "")]
    assert chat_format.format_conversations(events.where("false")).count() == 0


def test_main_text_on_held_out_pages():
    model = main_text.train_on()
    right = total = 0
    for page in example_pages(200, seed=77):
        blocks = page_blocks(page)
        right += sum(b.main == label for b, label in zip(blocks, model.labels(blocks)))
        total += len(blocks)
    assert right / total > 0.97
    assert model.text(None) == model.text("") == ""
    page = ('<nav><a href="/">Home</a></nav><article><h1>T&amp;T</h1><p><b>One\n two<br>three.'
            "<p>Four.</article><footer>&copy; site</footer>")
    assert model.text(page) == "T&T\n\nOne two three.\n\nFour."


@pytest.mark.parametrize(
    "text,licenses",
    [
        (None, []), ("", []), ("No licence here.", []),
        ("Owls.\nReleased under the MIT License.\nMore.", ["MIT"]),
        ("Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
         ["CC-BY-NC-4.0", "Apache-2.0"]),
    ],
)
def test_licenses_by_sentence(spark, text, licenses):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(license_scan.find_licenses("text").alias("l")).first().l == licenses


def test_longest_license_rule_wins(spark):
    names = ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorsement"]
    full = ". ".join(license_scan.SENTENCES[n] for n in names) + "."
    short = ". ".join(license_scan.SENTENCES[n] for n in names[:3]) + "."
    df = spark.createDataFrame([(full,), (short,)], "text string")
    found = df.select(F.array_join(license_scan.find_licenses("text"), ",")).collect()
    assert [r[0] for r in found] == ["BSD-3-Clause", "BSD-2-Clause"]


GPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version."""


def test_wrapped_and_commented_licenses_are_found(spark):
    whole = {spdx: names for names, spdx in license_scan.RULES}
    texts = {"GPL-2.0-or-later": GPL_NOTICE}
    for spdx in ("MIT", "ISC", "BSD-2-Clause"):
        texts[spdx] = ". ".join(license_scan.SENTENCES[n].capitalize() for n in whole[spdx]) + "."
    rows = []
    for spdx, text in texts.items():
        for width in (40, 72):
            lines = textwrap.wrap(text, width)
            rows += [(spdx, "\n".join(lines)), (spdx, "/*\n * " + "\n * ".join(lines) + "\n */\nint main();"),
                     (spdx, "# " + "\n# ".join(lines)), (spdx, "dnl " + "\ndnl ".join(lines))]
    df = spark.createDataFrame(rows, "spdx string, text string")
    for row in df.select("spdx", license_scan.find_licenses("text").alias("found")).collect():
        assert row.found == [row.spdx]


@pytest.mark.parametrize(
    "text,licenses",
    [
        ("This project is licensed under the MIT License, see LICENSE.", ["MIT"]),
        ("Owls are licensed under the Apache License, Version 2.0 (the \"License\");", ["Apache-2.0"]),
        (GPL_NOTICE.replace("General", "Lesser General").replace("version 2", "version 2.1"), ["LGPL-2.1-or-later"]),
        (GPL_NOTICE.replace("General", "Affero General").replace("version 2", "version 3"), ["AGPL-3.0-or-later"]),
        ("Our maps are released under GPLv3+.", ["GPL-3.0-or-later"]),
        ("Made available under the terms of the Eclipse Public License 2.0.", ["EPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0-only"]),
        ("Apache License\n  Version 2.0, January 2004", ["Apache-2.0"]),
        ("To the extent possible under law, Ann Owl has waived all copyright and related or "
         "neighboring rights to Owl Maps.", ["CC0-1.0"]),
    ],
)
def test_notices_with_other_subjects_and_holders(spark, text, licenses):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(license_scan.find_licenses("text").alias("l")).first().l == licenses


EVERYDAY_NOTICES = {
    "License: MIT": ["MIT"],
    '{"name": "owls", "license": "Apache-2.0"}': ["Apache-2.0"],
    "# Owls\n\n## License\n\nMIT\n": ["MIT"],
    "MIT License\n\nCopyright (c) 2020 Ann Owl": ["MIT"],
    "Licensed under MIT": ["MIT"],
    "Licensed under either of Apache License, Version 2.0 or MIT license": ["Apache-2.0", "MIT"],
    "Licensed under either of\n * Apache License, Version 2.0\n   (LICENSE-APACHE or http://owls.example/LICENSE-2.0)\n"
    " * MIT license (LICENSE-MIT or http://owls.example/MIT)\nat your option.": ["Apache-2.0", "MIT"],
    "Dual licensed under the MIT and GPL-2.0 licenses.": ["MIT", "GPL-2.0-only"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Released under the zlib license.": ["Zlib"],
    "This is not released under the MIT License.": [],
    "It isn't licensed under the MIT License or GPLv3; it is licensed under MPL 2.0.": ["MPL-2.0"],
    "She was admitted to MIT and got her driving license.": [],
}


def test_everyday_notices(spark):
    df = spark.createDataFrame([(text,) for text in EVERYDAY_NOTICES], "text string")
    found = {r.text: r.found for r in df.select("text", license_scan.find_licenses("text").alias("found")).collect()}
    assert found == EVERYDAY_NOTICES


def test_text_under_its_name_is_one_statement(spark):
    grant = ". ".join(license_scan.SENTENCES[n] for n in ("mit-grant", "mit-keep-notice"))
    df = spark.createDataFrame([(f"The MIT License (MIT)\n\nCopyright (c) 2020 Ann Owl\n\n{grant}.",)], "text string")
    assert df.select(license_scan.find_licenses("text")).first()[0] == ["MIT"]


def test_endorsement_clause_may_name_any_holder(spark):
    names = ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorsement"]
    text = ". ".join(license_scan.SENTENCES[n] for n in names)
    rows = [(text.replace("the copyright holder", holder),) for holder in ("Owl Watch, Inc.", "the University")]
    df = spark.createDataFrame(rows, "text string")
    assert [r[0] for r in df.select(license_scan.find_licenses("text")).collect()] == [["BSD-3-Clause"]] * 2
