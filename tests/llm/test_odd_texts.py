"""Broken markup, endless repetition and short benchmark items, against plain
Python.  All texts, credentials included, are made up for the tests."""

import math
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from eventlake.llm import contamination, language, secrets

TAGS = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})\b""", re.IGNORECASE)


def test_markup_equals_one_pattern():
    pick = random.Random(5)
    parts = ["<", ">", "<!--", "-->", "<script>", "</script >", "<style a='b'>", "</STYLE>", "<html ", "lang='en'", " lang = fr",
             "<html lang=deu>", "text", " ", "\n", "-", "<scripts>", "</script", "é", "<HTML\nxml:lang=it", "langs=no"]
    for _ in range(20_000):
        page = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert language.visible_text(page) == TAGS.sub(" ", page), page
        found = DECLARED.search(page)
        assert language.declared_language(page) == (found[1].lower() if found else ""), page


@pytest.mark.parametrize("part", ["<!--", "<html ", "<script>", "<style></script>", "<", "<html lang>", "<html>"])
def test_broken_markup_takes_no_longer(part):
    began = time.monotonic()
    language.page_clues("http://a.example/", part * (1_000_000 // len(part)))
    assert time.monotonic() - began < 5


def test_many_secrets_in_one_text():
    pick = random.Random(1)
    draw = lambda: "".join(pick.choices(secrets.ENCODINGS[-1][:62], k=40))
    text = " ".join(f"password={draw()} and {draw()}" for _ in range(20_000))
    model = secrets.TextModel(np.bincount(np.frombuffer(b"the usual words of a text " * 99, np.uint8), minlength=256))
    known = secrets.known_spans(text)
    began = time.monotonic()
    found = list(secrets.candidates(text, known, model))
    assert time.monotonic() - began < 20
    assert len(known) == 20_000 and 19_000 < len(found) <= 20_000
    few = text[:20_000]
    known = secrets.known_spans(few)
    for start, end, *_ in secrets.candidates(few, known, model):
        assert not any(s < end and start < e for s, _, e in known)


def test_characters_of_equal_frequency_stand_for_nothing():
    assert secrets.TextModel(np.zeros(256)).step("abcdefgh" * 5) <= 1


def _found(items, texts, least_words=13):
    index = contamination.SeedIndex(list(range(len(items))), items)
    return {(row, item): tuple(rest) for row, item, *rest in contamination._found(index, pa.array(texts, pa.string()), least_words)}


def _aligned(item, text, least_words=13):
    """Whether any shift has a good stretch, or four fifths of a short item, by trying them all."""
    item, text = item.lower().split(), text.lower().split()
    enough = math.ceil(0.8 * len(item))
    for shift in range(1 - len(item), len(text)):
        equal = [0 <= i + shift < len(text) and text[i + shift] == w for i, w in enumerate(item)]
        best = gain = matched = 0
        for same in equal:
            gain, matched = (gain + 1, matched + 1) if same else (gain - 2, matched)
            if gain < 0:
                gain = matched = 0
            if gain > best:
                best, at_best = gain, matched
        if best and at_best >= min(least_words, enough) or len(item) < 20 and sum(equal) >= enough:
            return True
    return False


def test_short_items_equal_brute_force_alignment():
    pick = random.Random(9)
    draw = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    items, texts = [], []
    for size in range(3, 20):
        for changes in range(6):
            item = draw(size)
            copy = list(item)
            for i in pick.sample(range(size), min(changes, size)):
                copy[i] = "Other"
            items.append(" ".join(item))
            texts.append(" ".join([*draw(pick.randrange(30)), *copy, *draw(pick.randrange(30))]))
    found = _found(items, texts)
    want = {(t, i) for i, item in enumerate(items) for t, text in enumerate(texts) if _aligned(item, text)}
    assert set(found) == want and 17 * 2 < len(want) < len(items)
    # Longer items, up to a tenth of their words changed.
    items = [" ".join(draw(size)) for size in range(20, 31) for _ in range(20)]
    texts = []
    for item in items:
        copy = item.split()
        for i in pick.sample(range(len(copy)), len(copy) // 10):
            copy[i] = "Other"
        texts.append(" ".join([*draw(5), *copy, *draw(5)]))
    assert set(_found(items, texts)) == {(i, i) for i in range(len(items))}


def test_one_repeated_word_takes_seconds():
    items = ["so " * 200, "on and " * 100, "quite another text of a few words"]
    began = time.monotonic()
    found = _found(items, ["so " * 300_000, "on and " * 20_000, "so " * 12, None, ""])
    assert time.monotonic() - began < 20
    assert found == {(0, 0): (0, 0, 200, 200), (1, 1): (0, 0, 200, 200)}
