import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from crisisflow.llm.automata import infer
from crisisflow.llm.checksums import crc32c
from crisisflow.llm.fingerprints import containment, distinct_shingles, merge, read_sketch, resemblance, sketches, write_sketch
from crisisflow.llm.language import best_path
from crisisflow.llm.packing import _sequences, first_fit_decreasing
from crisisflow.llm.pages import main_text, parse, repeatable
from crisisflow.llm.shingles import shingle_sets
from crisisflow.llm.tokens import TextEncoder, read_tokenizer

# Made-up texts with blanks, marks and scripts that cut words in unusual ways.
ODD = ["", None, " ", "a", "one two", "a b c d e", "A b  C d e f", "x\n\ny \n z", "it's we'll 'S", "é É ß ÿ × ÷", "İ Σς 中文 😀", "12 345 6", "tail  ", "\x1ca\x85b\xa0c",
       "<|endoftext|> a", "one  two<|endoftext|>", "<|startoftext|>a <|ENDOFTEXT|>", "a   b", " \n\n a", "word " * 300]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_tokenizers_ids(name):
    from tokenizers import Tokenizer

    encoder, plain = TextEncoder(read_tokenizer(name)), Tokenizer.from_str(read_tokenizer(name))
    for text in ODD * 2:
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want


def test_checksum_of_known_and_long_strings():
    def bitwise(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    assert crc32c([b"123456789"])[0] == 0xE3069283
    parts = [random.Random(n).randbytes(n) for n in (4, 7, 255, 256, 257, 16385)]
    assert crc32c(parts).tolist() == [bitwise(p) for p in parts]


def test_shingle_counts_match_sets_of_words():
    for text, found in zip(ODD, shingle_sets(pa.array(ODD))):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        assert len(found) == len({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else ())
    same = list(shingle_sets(pa.array(["A b C d e f", "a B\tc d  e F", "a b c d e g"])))
    assert same[0].tolist() == same[1].tolist() != same[2].tolist()


def test_fingerprints_estimate_overlap_and_merge():
    words = [f"w{k}" for k in range(3000)]
    whole, half, other, empty = sketches(pa.array([" ".join(words), " ".join(words[:1500]), " ".join(f"v{k}" for k in range(900)), None]), 512)
    assert abs(resemblance(whole, half, 512) - 0.5) < 0.1 and resemblance(whole, other, 512) == 0
    assert abs(containment(half, whole, 512) - 1) < 0.15 and abs(distinct_shingles(whole, 512) / 2996 - 1) < 0.15
    assert merge(half, whole, 512).tolist() == whole.tolist() and resemblance(empty, empty) == 1 and resemblance(empty, half) == 0
    assert read_sketch(write_sketch(half)).tolist() == half.tolist()


def test_first_fit_decreasing_matches_a_plain_scan():
    sizes = [random.Random(k).randint(1, 100) for k in range(200)]
    room, want = [], []
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        spot = next((b for b, free in enumerate(room) if free >= sizes[piece]), len(room))
        if spot == len(room):
            room.append(100)
            want.append([])
        room[spot] -= sizes[piece]
        want[spot].append(piece)
    assert first_fit_decreasing(sizes, 100) == want


def test_sequences_hold_every_token_once_with_little_padding():
    lengths = [random.Random(k).choice([1, 5, 63, 64, 65, 200, 1000]) for k in range(300)]
    held, padding = {k: [] for k in range(300)}, 0
    for sequence in _sequences(lengths, 64, 0.01):
        total = sum(n for _, _, n in sequence)
        assert 0 < total <= 64
        padding += 0 if total & (total - 1) == 0 else 64 - total
        for doc, start, n in sequence:
            held[doc] += range(start, start + n)
    assert all(sorted(held[k]) == list(range(n)) for k, n in enumerate(lengths)) and padding <= 0.01 * sum(lengths)


def test_best_path_equals_a_search_over_all_paths():
    from itertools import product

    for seed in range(30):
        scores = np.random.default_rng(seed).normal(0, 4, (6, 3))
        value = lambda path: sum(scores[k, s] for k, s in enumerate(path)) - 5 * sum(a != b for a, b in zip(path, path[1:]))
        assert abs(value(best_path(scores, 5.0)) - max(map(value, product(range(3), repeat=6)))) < 1e-9


def test_best_path_of_two_halves_that_a_third_language_covers():
    halves = np.array([[3.0, -9, 0]] * 4 + [[-9, 3.0, 0]] * 4)
    assert best_path(halves, 16.0).tolist() == [0] * 4 + [1] * 4
    assert best_path(halves[1:-1], 18.5).tolist() == [2] * 6


def test_automaton_learns_a_format():
    # Made-up credentials: 18 hexadecimal digits.
    draw = random.Random(1)
    make = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    automaton = infer([make(18) for _ in range(300)])
    assert automaton.likelihood(make(18)) > -0.1 > automaton.likelihood(make(12)) and automaton.likelihood("hello-world-12345") < -2


def test_page_parts_and_templates():
    html = "<nav>menu</nav><div id=a><p>One <b>bold</b> &amp; two<p>Three</div><div>repeat</div><div class='comments'>no</div>"
    root = parse(html)
    assert main_text(root, set()) == "One bold & two\nThree\nrepeat"
    repeated = repeatable(parse("<div>repeat</div>"))
    assert main_text(root, repeated) == "One bold & two\nThree"
    assert main_text(parse(f"<header>x</header><article><h1>T</h1><div>repeat</div><form>f</form></article>{html}"), repeated) == "T\nrepeat"
    assert main_text(parse(None), set()) == "" and main_text(parse("<" * 50 + "<b>" * 3000), set()) is not None


def test_main_content_survives_marked_elements_around_it():
    article = "<article><h1>Title</h1><h2 id='related-work'>Related work</h2><h2 id=comments>Comments</h2><p>Text</p></article>"
    want = "Title\nRelated work\nComments\nText"
    for around in ("<div class='layout with-sidebar'>{}</div>", "<div class=sidebar>{}</div>", "<form>{}</form>", "<div id=widget><form>{}</form></div>"):
        assert main_text(parse("<nav>menu</nav>" + around.format(article)), set()) == want
        assert main_text(parse("<nav>menu</nav>" + around.format(f"<div>{article[9:-10]}</div>")), set()) == want
    assert main_text(parse(f"{article}<aside><article>More</article></aside><div class=comments>{'no ' * 99}</div>"), set()) == want


def test_tokenizer_folder_is_a_parameter():
    assert read_tokenizer("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]) == read_tokenizer("word_bpe_49k.json")
