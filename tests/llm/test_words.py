import re

import numpy as np

from brightlake.llm.words import Words, windows

TEXTS = ["", "one", "  a  b\tc\r\na ", "\n", "naïve text\x0b\x0cwith ünïcode  x", "a b", "x" * 50 + " y"]


def test_words_match_a_regular_expression():
    want = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in TEXTS]
    words = Words([t.encode() for t in TEXTS])
    flat = [w for text in want for w in text]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.stops)] == flat
    assert words.text.tolist() == [i for i, text in enumerate(want) for _ in text]
    hashes = words.hashes()
    assert all((hashes[i] == hashes[j]) == (flat[i] == flat[j]) for i in range(len(flat)) for j in range(len(flat)))
    keep = np.arange(len(flat)) % 3 != 1
    assert [t.decode() for t in words.joined(keep)] == [
        " ".join(w for w, k in zip(text, keep[a:]) if k) for text, a in zip(want, words.bounds)]


def test_no_texts():
    words = Words([])
    assert len(words) == 0 and words.joined(np.zeros(0, bool)) == []
    assert len(windows(words.hashes(), 13)) == 0
