"""Token codec, chat formatting, decontamination, classifier and language model on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm.bpe_codec import VOCABULARY_FILE, Decoder, Encoder, Vocabulary, decode_tokens, encode_texts, read_vocabulary
from marketbars.llm.chat_format import format_conversations, read_turns, rendered_text
from marketbars.llm.decontamination import _pieces, contaminated
from marketbars.llm.quality_classifier import grade_documents
from tests.llm.corpus import documents, words


def odd_texts() -> list[str]:
    draw = random.Random(1)
    parts = ["a", "é", " ", "  ", "\n", "'re", "'l", "<|endoftext|>", "<|endof", "中", "😀", "1", "-", "=", "x" * 7]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randrange(50))) for _ in range(500)]
    return ["", *mixed, "a" * 3000, " " * 1000 + "x", "ab" * 1500, "-" * 1001]


def test_codec_equals_the_library_in_any_chunks():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    vocabulary = Vocabulary(read_vocabulary())
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
    for i, text in enumerate(odd_texts()):
        expected = library.encode(text, add_special_tokens=False).ids
        size = i % 7 + 1
        chunks = [text[at : at + size] for at in range(0, len(text), size)]
        assert encoder.encode(text).tolist() == np.concatenate(list(encoder.stream(chunks))).tolist() == expected
        assert decoder.decode(np.array(expected, np.int32)) == text


def test_codec_tables_round_trip(spark):
    texts = [*odd_texts()[:50], None]
    vocabulary = read_vocabulary()
    decoded = decode_tokens(encode_texts(documents(spark, texts), vocabulary), vocabulary)
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_conversations_read_back_with_attachments(spark):
    # The turns are made up; some look like control strings.
    part = "struct<type:string,text:string,ref:string,units:double>"
    rows = [
        (1, 1, "assistant", [("text", "<|end|> <\\|x \\<|", None, None), ("image", None, "a.png", None)]),
        (1, 0, "user", [("audio", None, "b.wav", 2.0), ("text", "hi<|says|>", None, None), ("document", None, "c.pdf", 1.5)]),
        (2, 0, None, None),
        (3, 0, "assistant", [("text", "a <", None, None), ("text", None, None, None), (None, "|end|> b", None, None), ("image", None, "d.png", None), ("text", "<", None, None)]),
    ]
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts array<{part}>")
    formatted = format_conversations(turns)
    got = {
        r.conv_id: r
        for r in formatted.select("*", read_turns(rendered_text(F.col("segments"))).alias("turns")).collect()
    }
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "<|audio|>hi<|says|><|document|>"),
        ("assistant", "<|end|> <\\|x \\<|<|image|>"),
    ]
    assert [tuple(a) for a in got[1].attachments] == [("audio", "b.wav", 50), ("document", "c.pdf", 768), ("image", "a.png", 256)]
    # The loss leaves out control strings and the placeholders of attachments.
    assert [s.text for s in got[1].segments if s.in_loss] == ["<\\|end|> <\\\\|x \\<\\|"]
    assert [tuple(t) for t in got[3].turns] == [("assistant", "a <|end|> b<|image|><")]
    assert [s.text for s in got[3].segments if s.in_loss] == ["a <\\|end|> b", "<"]
    assert [tuple(t) for t in got[2].turns] == [("", "")]


def test_benchmark_copies_and_paraphrases_are_found(spark):
    items = [words(100 + i, 40, 100_000) for i in range(5)]
    changed = [w if i % 10 else "other" for i, w in enumerate(items[1])]
    texts = [" ".join(words(i, 300, 3_000)) for i in range(30)]
    texts += [f"{texts[0]} {' '.join(items[0]).upper()} {texts[1]}", f"{texts[2]} {' '.join(changed)}", None, ""]
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (9, None), (10, " ")], "item_id bigint, text string")
    docs = documents(spark, texts).withColumn("item", F.lit(0))
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(30, 0), (31, 1)}
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_an_answer_begins_at_the_same_word_whatever_the_spaces():
    # A no-break space belongs to its word, as everywhere else.
    [piece] = _pieces([(1, "what\u00a0is it\u00a0now? yes it\u00a0is")])
    assert (len(piece.words), piece.answer) == (4, 2)


def test_grades_of_held_out_documents(spark):
    def text(i: int) -> str:
        bad = ["awful", "horrid"][: 2 - i % 3]
        return " ".join([*words(i, 50), *bad])

    docs = documents(spark, [*(text(i) for i in range(600)), None])
    ratings = spark.createDataFrame([(i, i % 3) for i in range(450)], "doc_id bigint, grade int")
    graded = {r.doc_id: r for r in grade_documents(docs, ratings, 3).collect()}
    right = sum(round(graded[i].expected_grade) == i % 3 for i in range(450, 600))
    assert right >= 140
    assert all(r.tail_chances[0] >= r.tail_chances[1] for r in graded.values())
    assert abs(grade_documents(docs, ratings.limit(0), 3).first().expected_grade - 1) < 1e-6
