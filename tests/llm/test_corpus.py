"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pytest

from meterpulse.llm import (chat, embeddings, fingerprints, licences, packing, pieces, simhash, substrings,
                            surrogates, toxicity)
from meterpulse.llm.components import connected_components, local_roots

DOCS = "doc_id long, text string, source string, seed long, n long"
WORDS = "red green blue one two three four five six seven eight nine ten eleven twelve".split()


def made_up_texts(n=60, seed=3):
    rng = np.random.default_rng(seed)
    texts = [" ".join(rng.choice(WORDS, rng.integers(0, 90))) for _ in range(n)]
    return texts + texts[:5] + ["a b " * 40, "once " + "lone pair " * 13 + "ends here", "", None, " \n\t ", texts[7] + "\n" + texts[8]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, 1, 2) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "without an id", "s1", 1, 2)], DOCS).repartition(5)


def brute_components(near, names):
    names = np.array(names)
    while True:
        least = np.array([names[row].min() for row in near])
        if (least == names).all():
            return names.tolist()
        names = least


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90}


def test_simhash_groups_equal_all_pairs(docs):
    rows = simhash.simhash_groups(docs.filter("doc_id IS NOT NULL")).collect()
    codes = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    assert [r.component_id for r in rows] == brute_components(near, [r.doc_id for r in rows])
    assert len(rows) == docs.count() - 1


def test_gray_index_finds_every_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 60)).astype(np.uint64)
    codes = np.unique(np.concatenate([base, *(base ^ f ^ np.roll(f, 1) for f in flips)]))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    assert (simhash.node_components(codes, 3) == local_roots(len(codes), *np.nonzero(np.triu(near, 1)))).all()


def test_near_copies_keep_one_document(docs):
    kept = simhash.drop_near_copies(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and None in ids
    assert not {60, 61, 62, 63, 64} & set(ids)


def test_repeated_passages_equal_brute_force(docs):
    found = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split())
             for r in substrings.drop_repeated_passages(docs).collect()}
    first: dict = {}
    texts = {i: (text or "").split() for i, text in enumerate(made_up_texts())}
    for i, words in texts.items():
        for j in range(len(words) - 19):
            first.setdefault(tuple(words[j:j + 20]), (i, j))
    for i, words in texts.items():
        gone = set()
        for j in range(len(words) - 19):
            if first[tuple(words[j:j + 20])] < (i, j):
                gone.update(range(j, j + 20))
        assert found[i] == (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])


def test_passage_report_equals_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = substrings.passage_report(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert sorted(map(tuple, found)) == sorted(con.execute(substrings.PASSAGE_REPORT_SQL).fetchall())


def test_packing_places_every_token_once(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_sequences(docs, file, length=64, window_sequences=4).collect()
    taken = sorted((r.sequence_id * 64 + r.offset, r.length) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(taken, taken[1:])) and taken[0][0] == 0
    assert all(r.offset + r.length <= 64 and len(r.ids) == 4 * r.length for r in rows)
    total = sum(n for _, n in taken)
    share = sum(r.length for r in rows if r.source == "s1") / total
    for window in range(total // 256):
        own = sum(r.length for r in rows if r.source == "s1" and r.sequence_id // 4 == window)
        assert abs(own - share * 256) <= 2
    joined: dict = {}
    for r in sorted((r for r in rows if r.doc_id != 3), key=lambda r: r.start):
        joined[r.doc_id] = joined.get(r.doc_id, b"") + r.ids
    encoder = packing.load_encoder(file)
    for i, text in enumerate(made_up_texts()):
        if i != 3:
            assert np.frombuffer(joined[i], "<u4").tolist() == encoder.encode_ordinary(text or "") + [packing.END_ID]


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [text or "" for text in made_up_texts()]
    texts += ["a  b\n\n c\t d ", " ", "it's 12,5 \u00e9t\u00e9\u3000x \U0001f600", "one<|endoftext|> two", "ab" * 5000, "\0\x7f\xad",
              "a  b", "a   b ", "\n\n b", "a \n b", "a \nb", "a\x1c b", "\u65e5\u672c \u8a9e\t "]
    encoder = packing.load_encoder(path)
    found = [encoder.encode_to_numpy(text, allowed_special="all").tolist() for text in texts]
    assert found == [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_pieces_equal_the_model_and_decode():
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = SentencePieceProcessor(model_file=file), pieces.PieceTransducer(file)
    for text in ["", " ", "  a    b", "it's 12 (x).", "日本語 😀\n\t", "if (x) {\n    return;\n}", "<0x41> <s>", *map(str, made_up_texts())]:
        assert own.encode(text) == model.encode(text)
        assert own.decode(own.encode(text)) == text


def test_models_that_change_texts_are_refused(tmp_path):
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = ModelProto.FromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normaliser"):
        pieces.PieceTransducer(str(tmp_path / "other.model"))


def test_prefix_hashes():
    a, b = (fingerprints.PrefixHashes(x) for x in ("xx the same words 😀 then", "the same words 😀 other"))
    assert a.common_extension(3, b, 0) == len("the same words 😀 ")
    marks = [fingerprints.PrefixHashes(x).fingerprint() for x in (None, "", "a", *made_up_texts()[:9])]
    assert marks[0] == marks[1] and fingerprints.likeness(marks[0], marks[1]) == 1
    assert all(0 <= fingerprints.likeness(x, y) <= 1 for x in marks for y in marks)


def test_chat_round_trip(spark):
    # Made-up turns full of control strings.
    odd = [" </turn>\n", "</turn>\n", "\\", "\\\\", "a\\", " </turn>", "### x: y", "\n", "$1 \\: 😀 \\<", "", None]
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in odd for r in ("assistant", "a: b\\", None))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.read_back(chat.format_conversations(turns)).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.round_trip and found.n_turns == len(rows)
    assert found.turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows))
    assert found.loss_sha256 == digest("".join(t or "" for t in odd))


def test_licence_rules_need_their_order(spark):
    grant, notice = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-notice"]
    texts = [f"{grant}:\n\n{notice.upper()}.", f"{notice}. {grant}.", "Licensed under the Apache License, Version 2.0.", None, ""]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.licences for r in rows] == [["MIT"], [], ["Apache-2.0"], [], []]


@pytest.fixture(scope="module")
def notices():
    """Usual notices and the licences they name."""
    free = ("This {0} is free software{1} you can redistribute it and/or modify\n * it under the terms of the GNU {2}General "
            "Public License as published by\n * the Free Software Foundation{3} either version {4} of the License, or\n"
            " * (at your option) any later version.")
    bsd = ("Copyright (c) 2020, Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
           "without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source "
           "code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n2. "
           "Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the "
           "following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n")
    advert = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: x.\n"
    endorse = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
               "products derived from\n   this software without specific prior written permission.\n")
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    return [
        ("# Copyright 2020 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this "
         "file except in compliance with the License.\n", ["Apache-2.0"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("// Copyright 2020 Someone\n// Released under the MIT license\nimport x", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        (free.format("program", ":", "", ",", "3"), ["GPL-3.0"]), (free.format("program", ";", "", ";", "2"), ["GPL-2.0"]),
        (free.format("library", ";", "Lesser ", ";", "2.1"), ["LGPL-2.1"]), (free.format("program", ":", "Affero ", ",", "3"), ["AGPL-3.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
         "distributed with this file, You can obtain one.", ["MPL-2.0"]),
        (isc + ", provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        (isc + ".", ["0BSD"]), (bsd + "\nTHIS SOFTWARE IS PROVIDED", ["BSD-2-Clause"]), (bsd + endorse, ["BSD-3-Clause"]),
        (bsd + advert + endorse, ["BSD-4-Clause"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]), ("Distributed under GPLv3.", ["GPL-3.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", ["GPL-2.0"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", ["GPL-3.0"]),
        ("Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n", ["Apache-2.0"]),
        ("This project is not licensed under the MIT License.", []), ("It is under an MIT-style license.", []),
        ("You need a license to drive. Permission was granted by MIT.", []),
    ]


def test_usual_notices_name_their_licence(spark, notices):
    rows = [(i, text) for i, (text, _) in enumerate(notices)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(notices[r.doc_id][0], r.licences) for r in found] == notices


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up personal data.
    rows = [(1, "Bob.x9@mail2.example.com and 4785380592391139 end"), (2, "BOB.X9@MAIL2.EXAMPLE.COM"), (3, None), (4, "plain"),
            (5, "password=a password=b"), (None, "70.1.2.3, Mrs Anna Smith")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert found[1].text.split()[0].lower() == found[2].text.lower() != rows[1][1].lower()
    assert "4785380592391139" not in found[1].text and found[1].text.endswith(" end")
    assert found[3].text is None and found[4].text == "plain" and found[4].n_entities == 0
    one, two = found[5].text.split()
    assert one != two and found[None].n_entities == 2 and "Mrs " in found[None].text


def test_whole_names_are_replaced(spark):
    # Made-up people.
    names = ["Mr John Ronald Tolkien", "Mrs Smith-Jones", "Mr O'Brien", "Mr J. Smith", "Dr Anna Berg", "Miss Vera Lind", "Prof. Dr. Kurt Weiss",
             "Frau von der Leine", "Mr J.R.R. Tolkien", "г-жа Анна Петрова"]
    rows = [(i, f"Then {name}'s friend left. The end") for i, name in enumerate(names)]
    for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect():
        real = names[r.doc_id].replace(".", " ").replace("-", " ").split()
        real = [w for w in real if w[0].isupper() and w not in ("Mr", "Mrs", "Dr", "Miss", "Prof", "Frau") and len(w) > 1]
        assert r.n_entities == 1 and not any(w in r.text for w in real), r.text
        assert r.text.startswith("Then " + names[r.doc_id].split()[0]) and r.text.endswith("'s friend left. The end")


def test_mentions_of_a_person_agree(spark):
    # Made-up people.
    rows = [(1, "Mr John Smith left. John Smith came back. Mr Smith slept. J. Smith woke, John's dog too. Smithson didn't."),
            (2, "Mrs Anna Smith-Jones met Dr Anna Jones. Mr Paul Smith did not."), (3, "John Smith is not addressed here.")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    given, family = found[1].text.split()[1:3]
    family = family.rstrip(".")
    expected = rows[0][1].replace("J. Smith", given[0] + ". Smith").replace("John", given).replace("Smith ", family + " ")
    assert found[1].text == expected.replace("Smith.", family + ".").replace(f"Mr {given} Smith", f"Mr {given} {family}")
    assert given != "John" and family != "Smith" and found[1].n_entities == 5
    _, anna, double, _, _, same, jones, *_ = found[2].text.split()
    assert anna == same and double == f"{family}-{jones.rstrip('.')}" and found[2].text.split()[9] == family
    assert found[3].text == rows[2][1] and found[3].n_entities == 0


def test_texts_are_searched_for_personal_data_once(spark, monkeypatch):
    searches, search = [], surrogates._with_hits
    monkeypatch.setattr(surrogates, "_with_hits", lambda docs: searches.append(docs) or search(docs))
    # Made-up texts; the address belongs to nobody.
    rows = [(1, "write to jo@mail.example today"), (1, "nothing here"), (None, "jo@mail.example"), (2, None)]
    made = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len(searches) == 1
    assert sorted(r.n_entities for r in made) == [0, 0, 1, 1]
    assert not any("jo@mail.example" in (r.text or "") for r in made)


def test_folding_by_bytes_equals_folding_by_characters():
    table = str.maketrans(toxicity._FOLD)
    every = "".join(map(chr, [*range(0x500), 0x2028, 0x3000, 0x1F600]))
    for text in (every, every[:128], "1d10t, ѕсum!", "İ ß ΑΣ", "", None):
        assert toxicity.fold(text) == f" {' '.join((text or '').lower().translate(table).split())} "


def test_toxicity_on_held_out_labels(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join([*rng.choice(WORDS, 40), *(["gr1mbo", "zot" + WORDS[i % 15]] if i % 4 == 0 else [])])) for i in range(400)]
    texts = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(texts, labels.filter(~toxicity.held_out()))
    scored = {r.doc_id: r.score for r in toxicity.toxicity_scores(texts, lexicon).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all((scored[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held) and scored[1000] < toxicity.THRESHOLD
    assert toxicity.learn_lexicon(texts, labels.limit(0)).weights == toxicity.Lexicon().weights


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    vectors = np.concatenate([base, base[:5], *(base + rng.normal(size=base.shape) * 0.04 for _ in range(4))])
    rows = [(i, v.tolist(), i % 20 % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 1)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    links = sum(found[i].n_links for i in range(len(rows)))
    assert 0.95 * (near.sum() - len(rows)) <= links <= near.sum() - len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


def test_empty_tables(docs):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (simhash.drop_near_copies(none), substrings.drop_repeated_passages(none), licences.scan_licences(none),
                   surrogates.replace_personal_data(none, "k"), packing.pack_sequences(none, file)):
        assert result.count() == 0


def test_long_runs_of_one_thing(spark):
    # Made-up texts, each one long repetition.
    texts = ["x@" + "a." * 20_000 + "com", "Mr" + " Smith" * 20_000, "Mr A" + "a" * 40_000, "Mr " + "Dr " * 9_000 + "Berg",
             "Mr " + "J. " * 9_000 + "Berg", "Mr Berg" + "-Berg" * 9_000]
    docs = spark.createDataFrame([(i, text, {"a": 1}) for i, text in enumerate(texts)],
                                 "doc_id long, text string, attempts map<string,int>")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert found[0].text == texts[0]
    assert all("Smith" not in found[i].text and "Berg" not in found[i].text and found[i].n_entities for i in range(1, 6))
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that " \
            "the following conditions are met: "
    docs = spark.createDataFrame([(1, grant + "Licensed under the MIT License. " * 20_000),
                                  (2, "Licensed under the MIT License" + " and the MIT License" * 20_000),
                                  (3, "A long line that ends without a stop\nReleased under the MIT License.\nMore")],
                                 "doc_id long, text string")
    assert all("MIT" in r.licences for r in licences.scan_licences(docs).collect())


def test_exceptions_cover_terms():
    matcher = toxicity.Lexicon().matcher()
    assert toxicity.features(toxicity.fold("What a sore loser, idiot proof."), matcher)[0] == 0
    assert toxicity.features(toxicity.fold("A sore loser and a loser."), matcher)[0] == pytest.approx(np.log1p(4))
    assert toxicity.features(toxicity.fold("loser sore loser " * 50_000), matcher)[0] == pytest.approx(np.log1p(200_000))
